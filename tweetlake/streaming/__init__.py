"""Structured Streaming jobs over archive lines as they land."""
