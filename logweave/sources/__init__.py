"""Scans of line tables and text files, catalog tables and file exports."""
