"""Structured Streaming queries for the load pipeline, with checkpointed progress."""
