"""Structured Streaming jobs over the payload feed."""
