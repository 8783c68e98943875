"""Incremental loading of landed page files with Structured Streaming."""
