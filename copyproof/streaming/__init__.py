"""Structured Streaming jobs that keep targets in step with a feed."""
