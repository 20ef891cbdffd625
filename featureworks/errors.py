"""Exceptions for job failures that the user can fix."""


class DataError(ValueError):
    """Raised when the input violates a validation rule that the job is configured to enforce."""


class MissingInputError(FileNotFoundError):
    """Raised when a required file or table is missing or partially written."""
