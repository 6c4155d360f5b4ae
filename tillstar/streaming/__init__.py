"""Structured Streaming jobs for purchase events, with exactly-once processing across restarts."""
