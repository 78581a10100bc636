"""Restartable Structured Streaming jobs for scoring and real-time metrics."""
