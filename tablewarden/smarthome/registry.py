"""Job registry used by the CLI to look up jobs by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a job function that takes a session and input directory, and return it unchanged."""
    JOBS[function.__name__] = function
    return function


def expected_sql() -> dict[str, str]:
    """Map job names to DuckDB SQL that computes the expected result from the input tables.

    Jobs without an exact expected result, such as estimates and random keys, have no entry.
    """
    sql_dir = resources.files(__package__) / "sql"
    sql_files = sorted(sql_dir.iterdir(), key=lambda path: path.name)
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }
