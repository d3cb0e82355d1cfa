"""Structured Streaming jobs over landed log files, one micro-batch per file."""
