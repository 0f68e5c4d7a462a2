"""User-actionable errors. The CLI reports them without a stack trace."""

from collections.abc import Mapping

from pyspark.sql import DataFrame


class StarsiftError(Exception):
    """Base class for expected job failures."""


class MissingInputError(StarsiftError, FileNotFoundError):
    """A job's input does not exist, or the upstream job has not finished."""


class InvalidInputError(StarsiftError, ValueError):
    """An input exists but lacks required columns or has an unrecognized format."""


class NoReviewsCollectedError(StarsiftError):
    """The feed returned no reviews for any registered app, so no output was written."""


class ConstraintViolationError(StarsiftError):
    """New warehouse data violated a constraint; the warehouse is unchanged."""

    def __init__(self, message: str, reports: Mapping[str, DataFrame]):
        super().__init__(message)
        self.reports = reports


class ConcurrentWriteError(StarsiftError):
    """Another job published to the same location first."""


class RunStoppedError(StarsiftError):
    """A run was stopped on request and can be resumed."""
