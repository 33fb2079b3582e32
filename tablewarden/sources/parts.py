"""Range-partitioned tables with one folder per partition, so writes replace only affected ones.

This is dynamic partition overwrite for immutable files. Modified partitions are written to new
folders, which the next version references alongside the unchanged ones. Unlike an in-place
overwrite, it clears partitions whose last row was deleted, keeps earlier versions readable, and
can be committed atomically with other tables.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewarden.sources.datasets import Dataset, schema_to_ddl, write_partitioned

PART = "part"
# Initial target row count per partition, until the partition count reaches MOST_PARTS.
PART_ROWS = 8_000_000
FEWEST_PARTS, MOST_PARTS = 8, 2**15
# A table is repartitioned before any partition exceeds this multiple of its target size.
MAX_GROWTH_FACTOR = 4

_SAMPLES_PER_PART = 32


@dataclass(frozen=True)
class PartitionLayout:
    """A layout that stores ``columns`` range-partitioned by the SQL expressions in ``order``.

    Rows are sorted within each partition. ``order`` should end with a unique expression so that a
    hot key can span multiple partitions. It may reference columns that are not stored, provided
    that the input of every write includes them.
    """

    columns: Sequence[str]
    order: Sequence[str]

    def write(self, rows: DataFrame, folder: str) -> Dataset:
        """Write ``rows`` as evenly sized range partitions.

        The input is scanned three times, so stage it first if it is expensive to compute.
        """
        row_count = rows.count()
        target_partitions = min(
            max(math.ceil(row_count / PART_ROWS), FEWEST_PARTS), MOST_PARTS
        )
        sample = rows.sample(
            min(_SAMPLES_PER_PART * target_partitions / max(row_count, 1), 1.0), seed=0
        )
        sampled_keys = sample.agg(
            F.sort_array(F.collect_list(self._key())).alias("keys")
        )
        is_boundary = (
            f"at > 0 AND at * {target_partitions}L % size(keys) < {target_partitions}"
        )
        boundaries = F.expr(f"filter(keys, (key, at) -> {is_boundary})")
        boundaries_json, num_partitions = sampled_keys.select(
            F.to_json(boundaries), F.size(boundaries) + 1
        ).first()
        empty_dataset = Dataset(
            [""] * num_partitions,
            "",
            cuts=boundaries_json,
            part_rows=[0] * num_partitions,
        )
        row_deltas = dict.fromkeys(range(num_partitions), row_count // num_partitions)
        return self.overwrite(
            empty_dataset, self.with_part(rows, empty_dataset), row_deltas, folder
        )

    def with_part(self, rows: DataFrame, stored: Dataset) -> DataFrame:
        """Add each row's partition ID as ``part`` by binary search on the ``stored`` boundaries."""
        key = self._key()
        boundaries = F.from_json(
            F.lit(stored.cuts), ArrayType(rows.select(key).schema[0].dataType)
        )
        steps = [2**power for power in reversed(range(len(stored.paths).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(boundaries, index + step - 1) <= key, index + step
            ).otherwise(index)

        return rows.withColumn(PART, F.aggregate(F.lit(steps), F.lit(0), advance_index))

    def overwrite(
        self,
        stored: Dataset,
        rows: DataFrame,
        row_deltas: Mapping[int, int],
        folder: str,
    ) -> Dataset:
        """Overwrite the partitions in ``row_deltas`` with ``rows``, which must include ``part``."""
        repartitioned_df = rows.select(PART, *self.columns).repartition(PART)
        return self.overwrite_dealt(stored, repartitioned_df, row_deltas, folder)

    def overwrite_dealt(
        self,
        stored: Dataset,
        rows: DataFrame,
        row_deltas: Mapping[int, int],
        folder: str,
    ) -> Dataset:
        """Like ``overwrite``, but for rows that are already partitioned by ``part``."""
        sorted_df = rows.select(PART, *self.columns).sortWithinPartitions(
            PART, *self.columns
        )
        new_partitions = write_partitioned(
            sorted_df, folder, PART, [*map(str, row_deltas)]
        )
        paths = [*stored.paths]
        row_counts = [*stored.part_rows]
        for partition_id, delta in row_deltas.items():
            (paths[partition_id],) = new_partitions[str(partition_id)].paths
            row_counts[partition_id] += delta
        return replace(
            stored,
            paths=paths,
            schema=schema_to_ddl(sorted_df.drop(PART)),
            part_rows=row_counts,
        )

    def _key(self) -> Column:
        return F.struct(
            [F.expr(expr).alias(f"key_{i}") for i, expr in enumerate(self.order)]
        )


def read_parts(
    spark: SparkSession, stored: Dataset, parts: Collection[int]
) -> DataFrame:
    """Read only the given partitions' files, adding each row's partition ID as ``part``."""
    df = replace(
        stored, paths=[stored.paths[partition_id] for partition_id in parts]
    ).read(spark)
    partition_value = F.substring_index(
        F.substring_index("_metadata.file_path", f"/{PART}=", -1), "/", 1
    )
    return df.withColumn(PART, partition_value.cast("int"))


def has_capacity(stored: Dataset, row_deltas: Mapping[int, int]) -> bool:
    """Return whether each partition still fits in one task after applying ``row_deltas``."""
    total_rows = sum(stored.part_rows) + sum(row_deltas.values())
    max_rows = MAX_GROWTH_FACTOR * max(PART_ROWS, total_rows / MOST_PARTS)
    return all(
        stored.part_rows[partition_id] + delta <= max_rows
        for partition_id, delta in row_deltas.items()
    )
