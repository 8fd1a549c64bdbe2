"""Structured Streaming jobs over the rating event stream."""
