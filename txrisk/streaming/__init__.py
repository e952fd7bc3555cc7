"""Structured Streaming jobs: features, scoring and monitoring."""
