"""Restartable Structured Streaming jobs over the raw logs."""
