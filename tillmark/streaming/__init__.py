"""Structured Streaming jobs that update tables incrementally as loads arrive. Late data is never dropped."""
