"""Structured Streaming landing and stream-maintained day metrics."""
