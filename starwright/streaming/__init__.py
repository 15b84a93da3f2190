"""Structured Streaming jobs over the rental change stream."""
