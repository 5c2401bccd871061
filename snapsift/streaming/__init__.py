"""Structured Streaming jobs that process backups and store events as they arrive."""
