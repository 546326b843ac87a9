"""Structured Streaming jobs over the order and payment feeds."""
