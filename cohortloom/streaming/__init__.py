"""Structured Streaming jobs that incrementally update stored tables and accept arbitrarily late records."""
