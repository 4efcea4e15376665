"""Structured Streaming jobs: entry intake and running billing totals."""
