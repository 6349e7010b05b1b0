"""Structured Streaming jobs over sales extract files."""
