"""Structured Streaming jobs for incoming extract files and the change feed.

Each job stores its checkpoint and tables in one output directory, and resumes from that
checkpoint when restarted with the same directory. Late-arriving changes are never dropped.
"""
