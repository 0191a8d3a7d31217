"""Structured Streaming jobs over the live JSON feed."""
