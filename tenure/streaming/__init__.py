"""Structured Streaming jobs over purchases, sessions and the order export."""
