"""Custom exceptions raised by jobs."""


class DataCheckError(RuntimeError):
    """Raised when a job's output fails validation. Nothing is published."""
