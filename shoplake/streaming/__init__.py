"""Incremental (Structured Streaming) loads of the stream profile."""
