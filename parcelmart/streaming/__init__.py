"""Structured Streaming jobs over arriving order files."""
