"""Structured Streaming jobs: the continuous statistics job and its companions."""
