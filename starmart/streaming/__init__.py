"""Structured Streaming jobs over the order extract."""
