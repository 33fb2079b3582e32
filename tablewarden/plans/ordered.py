"""Row numbers and running aggregates that avoid a window over an entire table or hot key."""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.plans.skew import (
    pieces_per_key,
    sample_for_planning,
    get_shuffle_partitions,
)
from tablewarden.plans.staging import run_concurrently, stage

BLOCKS_PER_PARTITION = 4

# SQL literal used as the ``order`` value of rows that represent a key's initial state.
MIN_LONG_SQL = f"{-(2**63)}L"

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33
_BLOCK = "_block"
_CARRY = "_carry"


class RunningAggregate(NamedTuple):
    """A value expression and its aggregate function: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[str], Column]
    value: Column


def number_rows(
    rows: DataFrame, column: str, order: Sequence[str], where: Column | None = None
) -> tuple[DataFrame, int]:
    """Number rows consecutively from 0 by a unique ``order``; return them and the numbered count.

    Rows that don't match ``where`` are kept, with a null row number. The rows are
    range-partitioned, indexed within each partition and staged, which pins the sampled range
    boundaries. Per-partition counts then convert the local indexes to global row numbers.
    """
    should_number = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    indexed = stage(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(should_number.desc(), *order)
        .withColumn(column, F.monotonically_increasing_id())
        .withColumn(column, F.when(should_number, F.col(column)))
    )
    partition_id = f"CAST(shiftright(`{column}`, {_INDEX_BITS}) AS INT)"
    counts = dict(
        indexed.filter(F.isnotnull(column))
        .groupBy(F.expr(partition_id))
        .count()
        .collect()
    )
    ordered_counts = (counts.get(index, 0) for index in range(max(counts, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_counts, initial=0)
    )
    row_number = F.expr(
        f"get(array({offsets}), {partition_id}) + (`{column}` & {2**_INDEX_BITS - 1}L)"
    )
    return indexed.withColumn(column, row_number), sum(counts.values())


def block_cutter(rows: DataFrame, order: str, blocks: int, column: str) -> Bucketizer:
    """Return a Bucketizer for up to ``blocks`` quantile ranges of ``order``, indexed as doubles."""
    fractions = ", ".join(f"{index / blocks}D" for index in range(1, blocks + 1))
    quantiles = F.expr(
        f"percentile_approx(double(`{order}`), array({fractions}), {10 * blocks})"
    )
    # Rebalance the sample so there are few sketches to merge, regardless of the input file count.
    sample = sample_for_planning(rows.select(order)).hint("rebalance")
    boundaries = sample.agg(quantiles).first()[0] or []
    splits = [-math.inf, *(sorted(set(boundaries[:-1])) or [0.0]), math.inf]
    return Bucketizer(splits=splits, inputCol=order, outputCol=column)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column per measure that aggregates the preceding rows with the same key.

    Equivalent to a window from the key's first row to the previous row, so the first row gets
    nulls. Hot keys are split into blocks by ``order[0]``, which must be numeric and non-null.
    Each block is seeded with a carry row that aggregates the preceding blocks, so it can be a
    separate window partition. ``rows`` is read several times: stage it if it is expensive.
    Pass ``like`` as a cheaper source of most of the rows for finding hot keys and block bounds.
    """
    values = rows.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )

    def apply_window(
        df: DataFrame, partition_by: Sequence[str], *order_by: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: measure.combine(name).over(window)
                for name, measure in measures.items()
            }
        )

    like = rows if like is None else like
    blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(rows)
    find_hot_keys = partial(pieces_per_key, like, keys)
    find_blocks = partial(block_cutter, like, order[0], blocks, _BLOCK)
    salt_count_sql, bucketizer = run_concurrently(
        rows.sparkSession, operator.call, [find_hot_keys, find_blocks]
    )
    if salt_count_sql is None:
        return apply_window(values, keys, *order)

    is_hot = f"{salt_count_sql} > 1"
    bucketed = bucketizer.transform(values)
    block_totals = (
        bucketed.filter(is_hot)
        .groupBy(*keys, _BLOCK)
        .agg(*[measure.combine(name).alias(name) for name, measure in measures.items()])
    )
    carry_rows = apply_window(block_totals, keys, _BLOCK).withColumn(
        _CARRY, F.lit(True)
    )
    data_rows = bucketed.withColumn(_BLOCK, F.expr(f"IF({is_hot}, {_BLOCK}, NULL)"))
    combined = data_rows.unionByName(carry_rows, allowMissingColumns=True)
    aggregated = apply_window(
        combined, [*keys, _BLOCK], F.desc_nulls_last(_CARRY), *order
    )
    return aggregated.filter(F.isnull(_CARRY)).drop(_BLOCK, _CARRY)
