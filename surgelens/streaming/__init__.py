"""Structured Streaming jobs over arriving raw ride files."""
