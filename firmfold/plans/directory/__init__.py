"""The company directory: consolidated addresses, derived tables and end-to-end pipelines."""
