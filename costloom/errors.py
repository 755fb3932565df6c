"""Exceptions raised when a job's data fails validation."""


class ValidationError(RuntimeError):
    """Raised when a job's input cannot be processed correctly, or its output does not reconcile with its input."""
