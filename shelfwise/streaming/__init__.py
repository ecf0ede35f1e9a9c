"""Structured Streaming jobs over the desk request log."""
