"""Structured Streaming jobs over arriving sale rows."""
