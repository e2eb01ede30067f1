"""Structured Streaming jobs that update tables incrementally from incoming files."""
