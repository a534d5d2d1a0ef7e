"""Structured Streaming jobs that incrementally update tables and accept arbitrarily late data."""
