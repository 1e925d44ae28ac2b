"""Structured Streaming jobs that keep revenue and stock current as rows arrive."""
