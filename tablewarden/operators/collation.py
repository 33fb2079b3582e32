"""Collation-aware lookups, uniqueness checks and deduplication for string keys.

Rows keep their original values. Only the join or grouping key is collated, and a hot key is
spread across tasks together with all its equivalent variants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.text import folded
from tablewarden.operators import mutations, screening
from tablewarden.operators.constraints import find_duplicate_keys
from tablewarden.operators.mutations import WriteResult
from tablewarden.operators.relational import lookup

SURVIVOR_ID = "kept_id"

_COLLATION_KEY = "_collated"


@dataclass(frozen=True)
class Collation:
    """A string equality rule. ``name`` can be any Spark collation, such as ``UNICODE_CI_AI``.

    Without a name, strings are compared after lowercasing and trimming trailing spaces.
    ``UTF8_LCASE_RTRIM`` differs only in treating both forms of lowercase sigma as equal.
    """

    name: str | None = None

    def key(self, column: str) -> Column:
        """Return the collated join and grouping key for a column."""
        return (
            folded(F.col(column)) if self.name is None else F.collate(column, self.name)
        )

    def lookup(
        self, df: DataFrame, lookup_df: DataFrame, on: str, how: str = "left"
    ) -> DataFrame:
        """Join the non-key columns of ``lookup_df``, whose key must be unique in this collation."""
        join_key = self.key(on).alias(_COLLATION_KEY)
        return lookup(
            df.select("*", join_key),
            lookup_df.select("*", join_key).drop(on),
            _COLLATION_KEY,
            how,
        ).drop(_COLLATION_KEY)

    def repeated(self, df: DataFrame, column: str) -> DataFrame:
        """Return one representative of each duplicated value, with its ``row_count``."""
        return find_duplicate_keys(
            df.select(self.key(column).alias(column)).dropna(), column
        )

    def reject_duplicates(
        self,
        df: DataFrame,
        column: str,
        order_by: str,
        existing: DataFrame | None = None,
    ) -> DataFrame:
        """Reject rows as ``duplicate`` if their value matches an existing or earlier row."""
        keyed = df.withColumns({"_spelled": F.col(column), column: self.key(column)})
        existing_keys = (
            None
            if existing is None
            else existing.select(self.key(column).alias(column))
        )
        screened = screening.reject_duplicates(keyed, [column], order_by, existing_keys)
        return screened.withColumn(column, F.col("_spelled")).drop("_spelled")

    def twins(self, df: DataFrame, column: str, row_id: str) -> DataFrame:
        """Map each duplicate row's ID to ``kept_id``, the lowest ID with an equal value."""
        keyed = df.select(row_id, self.key(column).alias(_COLLATION_KEY))
        groups = keyed.groupBy(_COLLATION_KEY).agg(
            F.min(row_id).alias(SURVIVOR_ID), F.count("*").alias("_size")
        )
        duplicates = lookup(keyed, groups.filter("_size > 1"), _COLLATION_KEY, "inner")
        return duplicates.filter(F.col(row_id) != F.col(SURVIVOR_ID)).select(
            row_id, SURVIVOR_ID
        )


def repoint_to_survivors(
    children: DataFrame, column: str, survivor_map: DataFrame
) -> WriteResult:
    """Repoint foreign keys from merged duplicates to the surviving row, leaving others as is."""
    joined = lookup(children, survivor_map.toDF(column, SURVIVOR_ID), column)
    updated = mutations.update(
        joined, F.isnotnull(SURVIVOR_ID), {column: F.col(SURVIVOR_ID)}
    )
    return updated.select(children.columns)
