"""Consolidate overlapping company datasets into one validated directory with Spark."""

__version__ = "0.1.0"
