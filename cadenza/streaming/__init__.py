"""Structured Streaming jobs over the landed payload folder."""
