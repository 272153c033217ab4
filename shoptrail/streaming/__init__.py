"""Structured Streaming jobs. Each builder returns a `StreamJob`, which the caller then runs."""
