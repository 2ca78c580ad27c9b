"""Structured Streaming jobs that incrementally update scores, totals and market metrics."""
