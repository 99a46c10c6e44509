"""Structured Streaming jobs whose output is independent of micro-batch boundaries and restarts."""
