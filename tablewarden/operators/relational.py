"""Joins and aggregations that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.plans.skew import join_many_to_one
from tablewarden.session import disable_union_output_partitioning

Keys = str | Sequence[str]


def as_list(keys: Keys) -> list[str]:
    """Normalize a column name or a sequence of names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    disable_union_output_partitioning(unioned.sparkSession)
    return unioned


def distinct_keys(df: DataFrame, keys: Keys) -> DataFrame:
    """Return the distinct values of ``keys``, including null."""
    return df.select(as_list(keys)).distinct()


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Keys,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to ``lookup_df``, which must have one row per join key. Null keys never match.

    Hot keys are salted; see ``join_many_to_one`` for details and for the meaning of ``like``.
    """
    joined = join_many_to_one(df, lookup_df, as_list(on), how, like)
    lookup_columns = lookup_df.columns if how in ("inner", "left") else []
    return joined.selectExpr(
        [f"`{name}`" for name in dict.fromkeys(df.columns + lookup_columns)]
    )


def semi_join(
    df: DataFrame, other: DataFrame, on: Keys, *, unique: bool = False
) -> DataFrame:
    """Keep rows whose key exists in ``other``. Set ``unique`` if ``other`` has unique keys."""
    return lookup(df, _select_join_keys(other, on, unique), on, "left_semi")


def anti_join(
    df: DataFrame, other: DataFrame, on: Keys, *, unique: bool = False
) -> DataFrame:
    """Keep rows whose key is null or does not exist in ``other``."""
    return lookup(df, _select_join_keys(other, on, unique), on, "left_anti")


def with_match_flag(
    df: DataFrame,
    other: DataFrame,
    on: Keys,
    flag_column: str,
    *,
    unique: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``other``."""
    flagged_keys = _select_join_keys(other, on, unique).selectExpr(
        "*", f"true AS `{flag_column}`"
    )
    joined = join_many_to_one(df, flagged_keys, as_list(on), like=like)
    input_columns = [f"`{name}`" for name in df.columns]
    return joined.selectExpr(
        *input_columns, f"`{flag_column}` IS NOT NULL AS `{flag_column}`"
    )


def _select_join_keys(df: DataFrame, keys: Keys, unique: bool) -> DataFrame:
    return df.select(as_list(keys)) if unique else distinct_keys(df, keys)


def with_child_aggregates(
    parents: DataFrame, children: DataFrame, on: Keys, **aggs: Column
) -> DataFrame:
    """Add aggregates over each parent's children, defaulting to 0 for parents with no children.

    Children are aggregated before the join, so a parent with many children does not skew it.
    """
    keys = as_list(on)
    aggregated = children.groupBy(keys).agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )
    zero_filled = [F.coalesce(name, F.lit(0)).alias(name) for name in aggs]
    return parents.join(aggregated, keys, "left").select(*parents.columns, *zero_filled)


def with_child_counts(
    parents: DataFrame, children: DataFrame, on: Keys, column: str
) -> DataFrame:
    """Add a column with each parent's child count."""
    return with_child_aggregates(parents, children, on, **{column: F.count("*")})


def count_where(df: DataFrame, **conditions: Column) -> DataFrame:
    """Count the rows matching each condition in one pass and return a single row."""
    return df.agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )


def get_earliest_records(df: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Return the row with the lowest ``order`` per key, using map-side aggregation."""
    return _select_row_per_key(df, as_list(keys), F.min_by(F.struct(df.columns), order))


def get_latest_records(df: DataFrame, keys: Keys, order: str) -> DataFrame:
    """Return the row with the highest ``order`` per key, using map-side aggregation."""
    return _select_row_per_key(df, as_list(keys), F.max_by(F.struct(df.columns), order))


def _select_row_per_key(df: DataFrame, keys: list[str], row_agg: Column) -> DataFrame:
    aggregated = df.groupBy(keys).agg(row_agg.alias("_row"))
    return aggregated.select(
        [name if name in keys else f"_row.`{name}`" for name in df.columns]
    )
