"""Structured Streaming jobs: continuous scoring and live report tables."""
