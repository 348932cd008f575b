"""Structured Streaming jobs: record entries, typed text lines and per-batch totals."""
