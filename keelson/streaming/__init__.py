"""Structured Streaming jobs built on the verified micro-batch runner."""
