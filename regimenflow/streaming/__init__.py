"""Structured Streaming jobs over arriving claim files."""
