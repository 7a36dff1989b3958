"""Structured Streaming jobs that incrementally update stored tables as drops and edits arrive."""
