"""Warehouse jobs: exports, reports, star schema loads, incremental merges and record history."""
