"""Structured Streaming jobs over the warehouse, text and request feeds."""
