"""Standardize records, places, postal addresses and categories."""
