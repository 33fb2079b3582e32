"""Surrogate key generation: consecutive numbers, sequences and UUIDs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.relational import Keys, as_list
from tablewarden.plans.ordered import number_rows

_ROW_NUMBER = "_number"


class KeyAssignment(NamedTuple):
    """Rows with their generated keys, and the resulting high-water mark.

    Save ``last_key`` for the next batch: the table's maximum key doesn't account for deleted rows.
    """

    rows: DataFrame
    last_key: int


def get_max_key(df: DataFrame, column: str) -> int | None:
    """Return the maximum key in a table, or None if it is empty."""
    return df.agg(F.max(column)).first()[0]


def assign_keys(
    df: DataFrame,
    column: str,
    order_by: Keys,
    after: int = 0,
    where: Column | None = None,
    step: int = 1,
) -> KeyAssignment:
    """Assign gapless keys following ``after``, ordered by ``order_by``, which must be unique.

    Rows that don't match ``where`` get null and consume no key. The result is staged, so every
    read returns the same keys regardless of input partitioning.
    """
    numbered, count = number_rows(df, _ROW_NUMBER, as_list(order_by), where)
    keyed = numbered.withColumn(column, (F.col(_ROW_NUMBER) + 1) * step + after).drop(
        _ROW_NUMBER
    )
    return KeyAssignment(keyed, after + count * step)


def renumber_keys(
    df: DataFrame, column: str, where: Column | None = None
) -> KeyAssignment:
    """Renumber keys from 1 in their current order, keeping the originals in ``old_<column>``."""
    old_column = f"old_{column}"
    return assign_keys(
        df.withColumnRenamed(column, old_column), column, old_column, where=where
    )


def assign_sequence_keys(
    df: DataFrame,
    column: str,
    order_by: Keys,
    where: Column,
    after: int = 0,
    step: int = 1,
) -> KeyAssignment:
    """Assign sequence values to rows matching ``where``. Other rows keep their existing keys."""
    keyed, last_key = assign_keys(df, "_drawn", order_by, after, where, step)
    return KeyAssignment(
        keyed.withColumn(column, F.coalesce("_drawn", column)).drop("_drawn"), last_key
    )


def assign_uuids(
    df: DataFrame, column: str, natural_key: Keys | None = None
) -> DataFrame:
    """Assign a UUID to every row.

    Random UUIDs can change between reads, so write them out before using them. UUIDs derived
    from ``natural_key`` are name-based (version 3) and deterministic across runs.
    """
    if natural_key is None:
        return df.withColumn(column, F.uuid())
    digest = F.md5(F.to_json(F.struct(*as_list(natural_key))))
    formatted_uuid = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    return df.withColumn(column, formatted_uuid)
