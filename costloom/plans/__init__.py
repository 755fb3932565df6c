"""Batch jobs that chain operators and handle table writes, validation and restarts."""
