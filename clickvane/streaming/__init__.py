"""Structured Streaming jobs over the tracking message log."""
