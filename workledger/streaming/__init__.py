"""Structured Streaming jobs over arriving allocations."""
