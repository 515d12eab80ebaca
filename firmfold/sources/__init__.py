"""Data I/O: source specifications, readers, sinks and persisted tables."""
