"""Structured Streaming jobs over landed order request files."""
