"""Structured Streaming jobs over arriving trip files and CSV export lines."""
