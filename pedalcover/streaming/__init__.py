"""Structured Streaming jobs that incrementally update quotes, counts and exposure."""
