"""Validate a table's column constraints in the same pass that writes it."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.operators.constraints import violation_conditions
from tablewarden.operators.spec import TableSpec
from tablewarden.sources.datasets import Dataset, write_dataset


@dataclass(frozen=True)
class CheckedWrite:
    """Written but uncommitted files, with the metrics observed during the write.

    ``violations`` maps each violated rule to the number of rows that violate it.
    ``last_key`` is the maximum value of a single-column primary key.
    """

    table: str
    row_count: int
    last_key: object
    violations: Mapping[str, int]
    _files: Dataset

    def accepted(self) -> Dataset:
        """Return the files to commit, or raise ``StatementRejectedError`` on any violation."""
        if self.violations:
            summary = ", ".join(
                f"{rule} ({count})" for rule, count in self.violations.items()
            )
            raise StatementRejectedError(
                "constraint", f"Rows break the rules of {self.table}: {summary}."
            )
        return self._files


def write_checked(rows: DataFrame, spec: TableSpec, output_dir: str) -> CheckedWrite:
    """Validate ``rows`` and write them with the schema of ``spec`` in a single pass.

    The counts and maximum key are observed metrics of the write tasks, which Spark counts once
    each, even if retried. A value that can't be cast to its column's type violates the rule
    ``<column>_type`` instead of failing the write. Unique keys aren't checked, as that would
    require a shuffle.
    """
    cast_columns = {
        field.name: F.col(field.name).try_cast(field.dtype) for field in spec.fields
    }
    rules = {}
    for field in spec.fields:
        rules |= violation_conditions(field)
        rules[f"{field.name}_type"] = (
            F.isnotnull(field.name) & cast_columns[field.name].isNull()
        )
    key = (
        cast_columns[spec.key]
        if spec.keys and len(spec.keys[0]) == 1
        else F.lit(None).cast("long")
    )

    observation = Observation()
    violation_counts = [
        F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()
    ]
    observed = rows.observe(
        observation,
        F.count("*").alias("_rows"),
        F.max(key).alias("_last"),
        *violation_counts,
    )
    files = write_dataset(
        observed.withColumns(cast_columns).select(spec.names), output_dir
    )
    metrics = observation.get
    violations = {rule: metrics[rule] for rule in rules if metrics[rule]}
    return CheckedWrite(
        spec.name, metrics["_rows"], metrics["_last"], violations, files
    )
