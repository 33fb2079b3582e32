"""Bounded-size sampling for model fitting, deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.columns import uniform


def bounded_sample(
    keys: DataFrame, max_rows: int, stratum_size: Column | None = None
) -> DataFrame:
    """Return up to ``max_rows`` distinct rows of a narrow table, choosing the lowest hashes.

    If ``stratum_size`` is given, strata are sampled equally, as far as their sizes allow. Rows very
    unlikely to be selected are filtered out at the scan, so few reach the sort.
    """
    stratum_size = F.lit(keys.count()) if stratum_size is None else stratum_size
    rank = uniform(0, *keys.columns) * stratum_size
    return (
        keys.filter(rank <= 1.1 * max_rows + 50)
        .distinct()
        .orderBy(rank)
        .limit(max_rows)
    )
