"""Exceptions that abort an entire write."""

from __future__ import annotations

from pyspark.sql import DataFrame


class StatementRejectedError(Exception):
    """A statement failed validation, so none of its changes were applied.

    ``reason`` is a stable error code such as ``has_children``. ``rows`` holds the violating rows
    if the rejection depends on data, and is None if the statement itself is invalid.
    """

    def __init__(self, reason: str, message: str, rows: DataFrame | None = None):
        super().__init__(f"{reason}: {message}")
        self.reason = reason
        self.message = message
        self.rows = rows


class ConcurrentCommitError(Exception):
    """Another writer committed first. Reopen the store and retry the job."""
