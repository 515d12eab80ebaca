"""File ingestion: load, validate, convert, reload and compare delivered files."""
