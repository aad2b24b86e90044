"""Exceptions raised by jobs."""


class PreconditionError(RuntimeError):
    """Raised when a job cannot proceed because an input or setting is missing, invalid or too small."""
