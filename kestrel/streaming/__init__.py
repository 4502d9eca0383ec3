"""Structured Streaming jobs over post files as they land."""
