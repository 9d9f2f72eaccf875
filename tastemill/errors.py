"""Exceptions for expected job failures."""


class JobError(ValueError):
    """Raised when a job fails with a user-facing error message."""


class DataQualityError(JobError):
    """Raised when data fails a quality check that the caller requested."""
