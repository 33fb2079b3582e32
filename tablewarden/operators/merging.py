"""Deduplicate rows by key."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators import screening
from tablewarden.operators.constraints import unique_rule_name
from tablewarden.operators.relational import Keys, as_list, lookup
from tablewarden.plans.staging import stage


class DeduplicationResult(NamedTuple):
    """The ``kept`` rows with their ``merged_rows`` count, and the distinct ``removed`` rows.

    Each removed row has a ``row_count``, a ``kept`` struct with the row retained for its key,
    a status and a reason.
    """

    kept: DataFrame
    removed: DataFrame


def deduplicate_by_key(
    df: DataFrame, key: Keys, priority: Column | None = None
) -> DeduplicationResult:
    """Keep the row with the highest ``priority`` for each ``key``, ranking nulls lowest.

    Null keys compare equal, and ties go to the row that sorts last. Identical rows are
    pre-aggregated, so a skewed key costs no more than any other.
    """
    key_struct = F.struct(*as_list(key)).alias("_key")
    rank = F.struct(
        (F.lit(0) if priority is None else priority).alias("_prefer"), *df.columns
    )
    row_counts = stage(df.groupBy(df.columns).agg(F.count("*").alias("row_count")))
    deduplicated = stage(
        row_counts.groupBy(key_struct).agg(
            F.max(rank).dropFields("_prefer").alias("kept"),
            F.sum("row_count").alias("merged_rows"),
        )
    )
    duplicate_keys = deduplicated.filter("merged_rows > 1").drop("merged_rows")
    duplicate_rows = lookup(
        row_counts.select("*", key_struct), duplicate_keys, "_key", "inner"
    ).drop("_key")
    removed_count = F.col("row_count") - (F.struct(*df.columns) == F.col("kept")).cast(
        "long"
    )
    removed = duplicate_rows.withColumn("row_count", removed_count).filter(
        "row_count > 0"
    )
    removed = screening.reject_where(
        removed, F.lit(True), "duplicate", unique_rule_name(key)
    )
    return DeduplicationResult(deduplicated.select("kept.*", "merged_rows"), removed)
