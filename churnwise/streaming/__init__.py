"""Structured Streaming jobs over the score log."""
