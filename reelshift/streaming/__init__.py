"""Structured Streaming jobs over arriving rental rows."""
