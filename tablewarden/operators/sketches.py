"""Sketches for approximate statistics and membership tests that avoid a full shuffle of keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
PERCENTILE_ACCURACY = 10_000

# A block is four 64-bit words plus its ID (40 bytes). Twelve keys per block, each setting two bits
# per word, cost 3.3 bytes per key and give a false positive rate of about 1 in 2,000.
WORDS_PER_BLOCK = 4
KEYS_PER_BLOCK = 12


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, exact ``filled_count`` and ``distinct_estimate``, in one scan.

    Values are hashed first because the HLL sketch ignores empty strings and supports few types.
    """
    summaries = []
    for name in columns:
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), HLL_REGISTER_BITS
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("filled_count"),
                F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return df.agg(F.array(summaries).alias("summaries")).select(F.inline("summaries"))


def estimate_percentiles(
    df: DataFrame, group_column: str, value_column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``row_count`` and an ``estimate`` (an observed value) per group and ``pct``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = df.groupBy(group_column).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(value_column, quantiles, PERCENTILE_ACCURACY).alias(
            "estimate"
        ),
    )
    with_pct = summary.withColumn("pct", F.lit(list(percentiles)))
    return with_pct.select(
        group_column, "row_count", F.inline(F.arrays_zip("pct", "estimate"))
    )


def find_heavy_hitters(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return values found in at least ``min_fraction`` of non-null rows, with their ``row_count``.

    The first scan finds candidates using 2 / min_fraction counters, with no false negatives. The
    second scan counts only those candidates, so no other values are shuffled.
    """
    values = df.select(column).dropna()
    candidates = values.freqItems([column], min_fraction / 2).first()[0]
    candidate = F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    counts = values.groupBy(candidate).agg(F.count("*").alias("row_count"))
    summary = counts.agg(
        F.sum("row_count").alias("_total"),
        F.collect_list(F.struct("*")).alias("_counts"),
    )
    with_total = summary.select("_total", F.inline("_counts")).dropna()
    return with_total.filter(F.col("row_count") / F.col("_total") >= min_fraction).drop(
        "_total"
    )


@dataclass(frozen=True)
class BloomTable:
    """A blocked Bloom filter stored as a DataFrame so that it can scale beyond one machine.

    Each key maps to a single block. Building takes one aggregation and probing one equi-join.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, column: str) -> BloomTable:
        """Build a Bloom filter from the values of a column."""
        block_count = max(1, math.ceil(df.count() / KEYS_PER_BLOCK))
        block_sql, masks = _bloom_bits(column, block_count)
        word_aggs = [
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()
        ]
        return cls(
            df.groupBy(F.expr(block_sql).alias("_block")).agg(*word_aggs), block_count
        )

    def test(self, keys: DataFrame, column: str, flag_column: str) -> DataFrame:
        """Flag the distinct ``keys`` that may be in the filter. There are no false negatives."""
        block_sql, masks = _bloom_bits(column, self.block_count)
        all_bits_set = " AND ".join(
            f"({mask} & ~{word}) = 0" for word, mask in masks.items()
        )
        joined = keys.withColumn("_block", F.expr(block_sql)).join(
            self.blocks, "_block", "left"
        )
        return joined.select(
            *keys.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(flag_column)
        )


def _bloom_bits(column: str, block_count: int) -> tuple[str, dict[str, str]]:
    """Return SQL expressions for a key's block ID and its two-bit mask for each word."""

    def bit_sql(index: int) -> str:
        return (
            f"shiftleft(1L, int(shiftright(xxhash64(1, `{column}`), {6 * index}) & 63))"
        )

    masks = {
        f"_word_{n}": f"({bit_sql(2 * n)} | {bit_sql(2 * n + 1)})"
        for n in range(WORDS_PER_BLOCK)
    }
    return f"pmod(xxhash64(`{column}`), {block_count}L)", masks
