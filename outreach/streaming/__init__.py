"""Structured Streaming versions of the running counts over the activity feed and the attempt log."""
