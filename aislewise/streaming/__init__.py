"""Structured Streaming jobs that incrementally update the same tables the batch jobs build."""
