"""Structured Streaming over landed page responses."""
