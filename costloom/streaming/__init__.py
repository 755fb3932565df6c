"""Structured Streaming jobs that keep stored tables up to date. Late-arriving data is never dropped."""
