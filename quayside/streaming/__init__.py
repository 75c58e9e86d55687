"""Structured Streaming jobs over the stream of yard moves."""
