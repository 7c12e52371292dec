"""Structured Streaming jobs over the daily till feed."""
