"""Structured Streaming jobs that resolve and classify lines as they arrive."""
