"""Structured Streaming jobs that incrementally update tables as listings and weather arrive."""
