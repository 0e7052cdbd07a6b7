"""Structured Streaming jobs over the signaling record stream."""
