"""Structured Streaming versions of the counting, merging and scoring jobs."""
