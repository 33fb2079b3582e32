"""Write-time rules: protected columns, derived values and logging of rejected statements."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.functions.conditions import if_else
from tablewarden.functions.statements import assigns
from tablewarden.operators.spec import Field, UpdateGuard, TableSpec
from tablewarden.sources.literals import from_rows

log = logging.getLogger(__name__)

REJECTED_STATEMENTS = TableSpec(
    "refusals",
    (
        Field("statement", "string"),
        Field("reason", "string"),
        Field("message", "string"),
    ),
)


def check_guards(
    guards: Sequence[UpdateGuard], assigned_columns: Iterable[str]
) -> None:
    """Raise ``StatementRejectedError`` if an update assigns a protected column.

    The update is rejected even if no row matches or no value would change.
    """
    assigned_columns = set(assigned_columns)
    for guard in guards:
        if assigned_columns.intersection(guard.columns):
            raise StatementRejectedError(guard.reason, guard.message)


def get_guard_violation(
    guards: Sequence[UpdateGuard], otherwise: str | None = None
) -> Column:
    """Return the reason of the first guard violated by each statement in a feed."""
    reasons = [F.when(assigns(*guard.columns), guard.reason) for guard in guards]
    return F.coalesce(*reasons, F.lit(otherwise).cast("string"))


def derive_on_insert(
    new_rows: DataFrame, column: str, condition: Column, value: Column
) -> DataFrame:
    """Overwrite ``column`` in new rows matching ``condition``, typically with a key-derived value."""
    return new_rows.withColumn(column, if_else(condition, value, F.col(column)))


class RejectionLog:
    """Records rejected statements so that subsequent statements can still run."""

    def __init__(self) -> None:
        self.entries: list[tuple[str, str, str]] = []

    def __bool__(self) -> bool:
        return bool(self.entries)

    @contextmanager
    def attempt(self, statement: str) -> Iterator[None]:
        """Run a block, catching and recording any ``StatementRejectedError``."""
        try:
            yield
        except StatementRejectedError as error:
            log.warning("Refused to %s: %s", statement, error)
            self.entries.append((statement, error.reason, error.message))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the ``statement``, ``reason`` and ``message`` of each rejection."""
        return from_rows(spark, REJECTED_STATEMENTS, self.entries)
