"""Structured Streaming jobs that keep the serving tables current from the log."""
