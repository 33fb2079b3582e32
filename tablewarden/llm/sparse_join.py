"""Join a small, narrow table to a large, wide one, using a Bloom filter to reduce the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.relational import union_all
from tablewarden.operators.sketches import BloomTable
from tablewarden.plans.skew import join_many_to_one
from tablewarden.plans.staging import stage

# Maximum Bloom filter size to broadcast: 40 MiB, enough for twelve million keys.
MAX_FILTER_BLOCKS = 2**20


def split_by_keys(
    rows: DataFrame, side: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the staged ``side``.

    A Bloom filter on the join key is applied during the scan, which runs once per output. If the
    filter would exceed ``MAX_FILTER_BLOCKS``, all rows are treated as possible matches.
    """
    key_hash = F.xxhash64(*on).alias("_key")
    bloom_filter = BloomTable.build(side.select(key_hash), "_key")
    if bloom_filter.block_count > MAX_FILTER_BLOCKS:
        return rows, rows.limit(0)
    bloom_filter = replace(bloom_filter, blocks=F.broadcast(stage(bloom_filter.blocks)))
    flagged = bloom_filter.test(rows.select("*", key_hash), "_key", "_possible")
    candidates = flagged.filter("_possible")
    unmatched = flagged.filter("NOT _possible")
    return candidates.drop("_key", "_possible"), unmatched.drop("_key", "_possible")


def join_sparse(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a left or inner ``join_many_to_one``, shuffling only the rows that may have a match."""
    candidates, unmatched = split_by_keys(rows, side, on)
    joined = join_many_to_one(candidates, side, on, how, rows if like is None else like)
    return union_all([joined, unmatched]) if how == "left" else joined
