"""Exceptions raised by barmill jobs."""


class BarmillError(Exception):
    """Base class for errors raised when a job cannot process its input."""


class UnreadableFileError(BarmillError):
    """Raised in strict mode when a CSV file cannot be parsed as bars."""


class OutputConflictError(BarmillError):
    """Raised when an output folder contains anything but a previous version of that output."""


class InsufficientHistoryError(BarmillError):
    """Raised when there are too few complete trading days for training and validation."""


class MissingMemberError(BarmillError):
    """Raised when an ensemble is missing a required member."""


class FeatureMismatchError(BarmillError):
    """Raised when a table does not have the features that an ensemble was trained on."""
