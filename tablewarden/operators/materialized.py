"""Materialized views: lookup copies, unique views, join views and grouped counts.

Views are refreshed incrementally from a *delta*: view rows, each with a signed change in count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.errors import StatementRejectedError
from tablewarden.functions.conditions import if_else
from tablewarden.operators.constraints import enforce, find_duplicate_keys
from tablewarden.operators.mutations import CHANGE_TYPE, WriteResult
from tablewarden.operators.relational import lookup, union_all, with_match_flag
from tablewarden.operators.spec import TableSpec
from tablewarden.plans.staging import run_concurrently, stage
from tablewarden.sources.datasets import Dataset
from tablewarden.sources.parts import PART, PartitionLayout

COPIES_PER_PIECE = 100_000

_COUNT = "_count"


def select_view_columns(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a view's columns, or raise if any is missing from the source or has changed type."""
    source_types = dict(source.dtypes)
    if mismatched := [
        field.name
        for field in spec.fields
        if source_types.get(field.name) != field.dtype
    ]:
        message = f"{spec.name} is bound to columns that have changed: {', '.join(mismatched)}."
        raise StatementRejectedError("schema_bound", message)
    return source.select(spec.names)


def validate_source_file_schemas(source: DataFrame, spec: TableSpec) -> None:
    """Raise if any source Parquet file lacks a view column or stores it with a different type.

    Schema merging on the executors detects type changes. A column missing from only some files
    reads as null there, so it is detected by comparing non-null counts with and without a default.
    """
    spark = source.sparkSession
    paths = [unquote(path) for path in source.inputFiles()]
    if not paths:
        return
    message = f"{spec.name} is bound to columns that not all files hold alike."
    try:
        merged = select_view_columns(spark.read.parquet(*paths, mergeSchema=True), spec)
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise StatementRejectedError("schema_bound", message) from error
    schema_with_defaults = StructType.fromDDL(spec.schema)
    for field in schema_with_defaults:
        field.metadata = {
            "EXISTS_DEFAULT": f"CAST(0 AS {field.dataType.simpleString()})"
        }
    count_exprs = [F.count(name) for name in spec.names]
    if (
        merged.agg(*count_exprs).first()
        != spark.read.schema(schema_with_defaults)
        .parquet(*paths)
        .agg(*count_exprs)
        .first()
    ):
        raise StatementRejectedError("schema_bound", message)


def build_unique_view(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a materialized view's rows after validating its schema and unique keys."""
    view = select_view_columns(source, spec)
    for key in spec.keys:
        message = f"{spec.name} must be unique on {', '.join(key)}."
        enforce(find_duplicate_keys(view, key), "duplicate", message)
    return view


def flag_unique_conflicts(rows: DataFrame, unique: str, flag_column: str) -> DataFrame:
    """Flag rows that would violate a view's unique key because it is null or duplicated."""
    flagged = with_match_flag(
        rows, find_duplicate_keys(rows, unique), unique, flag_column, unique=True
    )
    return flagged.withColumn(flag_column, F.col(flag_column) | F.isnull(unique))


def count_by_group(rows: DataFrame, group: str, value_column: str) -> DataFrame:
    """Return ``row_count`` and the ``count`` of non-null values per group.

    The row count lets a refresh distinguish an empty group from one that contains only nulls.
    """
    return rows.groupBy(group).agg(
        F.count("*").alias("row_count"), F.count(value_column).alias("count")
    )


def _sign() -> Column:
    return if_else(F.col(CHANGE_TYPE).isin("insert", "update_after"), 1, -1)


def changes_to_delta(changes: DataFrame) -> DataFrame:
    """Convert change records to a delta: -1 for each before image, +1 for each after image."""
    return changes.withColumn(_COUNT, _sign()).drop(CHANGE_TYPE)


def _aggregate_delta(delta: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        delta.groupBy(*columns)
        .agg(F.sum(_COUNT).alias(_COUNT))
        .filter(f"{_COUNT} != 0")
    )


def _union_with_delta(view: DataFrame, delta: DataFrame) -> DataFrame:
    return union_all(
        [view.withColumn(_COUNT, F.lit(1)), delta.select(*view.columns, _COUNT)]
    )


def refresh_rows(view: DataFrame, changes: DataFrame, ordinal_column: str) -> DataFrame:
    """Incrementally refresh a keyless view from change records, without reading its base table."""
    return apply_delta(view, changes_to_delta(changes), ordinal_column)


def apply_delta(view: DataFrame, delta: DataFrame, ordinal_column: str) -> DataFrame:
    """Apply a delta to a view that may contain any number of duplicate rows.

    Duplicates are shuffled as a count, then exploded in chunks and numbered in ``ordinal_column``.
    """
    counts = _aggregate_delta(_union_with_delta(view, delta), view.columns).filter(
        f"{_COUNT} > 0"
    )
    chunks = counts.selectExpr(
        "*", f"explode(sequence(1L, _count, {COPIES_PER_PIECE}L)) AS _first"
    )
    ordinals = F.explode(
        F.expr(f"sequence(_first, least(_first + {COPIES_PER_PIECE - 1}, _count))")
    )
    return chunks.repartition(*view.columns, "_first").select(
        *view.columns, ordinals.alias(ordinal_column)
    )


def aggregate_delta_by_partition(
    delta: DataFrame, layout: PartitionLayout, stored: Dataset
) -> tuple[DataFrame, dict[int, int]]:
    """Return the net delta per ``part``, and the change in row count of each affected partition.

    Updates to columns outside the view cancel out here, so they affect no partition.
    """
    net_delta = stage(
        _aggregate_delta(layout.with_part(delta, stored), [PART, *layout.columns])
    )
    return net_delta, dict(net_delta.groupBy(PART).agg(F.sum(_COUNT)).collect())


def refresh_partitions(partitions: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a delta to the affected partitions, with a single shuffle on the partition column."""
    counts = _aggregate_delta(
        _union_with_delta(partitions, delta).repartition(PART), partitions.columns
    )
    copies = F.explode(F.array_repeat(F.lit(True), F.col(_COUNT).cast("int")))
    return counts.select(*partitions.columns, copies.alias("_copy")).drop("_copy")


class JoinSide(NamedTuple):
    """One join input: its selected columns before the write, and its change records, if any."""

    before: DataFrame
    changes: DataFrame | None

    def delta(self) -> DataFrame | None:
        """Return the net delta of the selected columns, or None if they are unchanged."""
        if self.changes is None:
            return None
        net_delta = stage(
            _aggregate_delta(changes_to_delta(self.changes), self.before.columns)
        )
        return None if net_delta.isEmpty() else net_delta


def compute_join_delta(children: JoinSide, parents: JoinSide, key: str) -> DataFrame:
    """Return the delta of a child-to-parent inner join. Parents must be unique on ``key``.

    The result is the child delta joined to the old parents, plus the parent delta joined to the
    new children. Each join has a delta on one side, so the full tables are never joined to each
    other, and a small delta shuffles neither of them.
    """
    child_delta, parent_delta = run_concurrently(
        parents.before.sparkSession, JoinSide.delta, [children, parents]
    )
    current_children = children.before.withColumn(_COUNT, F.lit(1))
    delta_dfs = [current_children.limit(0).join(parents.before.limit(0), key)]
    if child_delta is not None:
        delta_dfs.append(lookup(child_delta, parents.before, key, "inner"))
        current_children = union_all([current_children, child_delta])
    if parent_delta is not None:
        version = F.struct(
            *parents.before.drop(key).columns, F.col(_COUNT).alias("_sign")
        )
        versions = parent_delta.groupBy(key).agg(
            F.collect_list(version).alias("_versions")
        )
        joined = lookup(current_children, versions, key, "inner").select(
            "*", F.inline("_versions")
        )
        delta_dfs.append(joined.withColumn(_COUNT, F.expr(f"{_COUNT} * _sign")))
    return union_all(delta_dfs).drop("_versions", "_sign")


def refresh_counts(
    counts: DataFrame, write_result: WriteResult, group: str, value_column: str
) -> DataFrame:
    """Refresh ``count_by_group`` output from a write's changes, without reading the base table."""
    changes, sign = write_result.changes(), _sign()
    count_deltas = changes.select(
        group,
        sign.alias("row_count"),
        if_else(F.isnull(value_column), 0, sign).alias("count"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "count")]
    return (
        counts.unionByName(count_deltas)
        .groupBy(group)
        .agg(*sum_exprs)
        .filter("row_count > 0")
    )
