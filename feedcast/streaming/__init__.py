"""Structured Streaming jobs: archiving, smoothing and live scoring."""
