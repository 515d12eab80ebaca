"""Reconciliation checks for outputs and data quality profiles of the sources and their keys."""
