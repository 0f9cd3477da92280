"""Restartable Structured Streaming jobs that process the live feed exactly once."""
