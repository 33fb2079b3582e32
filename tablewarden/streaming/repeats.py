"""Deduplicate a stream whose rows may arrive in any order."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.relational import union_all
from tablewarden.operators.sketches import BloomTable
from tablewarden.plans.skew import fits_broadcast, prefilter_by_keys
from tablewarden.plans.staging import stage
from tablewarden.sources.store import Append, Store, TableWrite

# Maximum size of a broadcast Bloom filter: 40 MiB, enough for twelve million duplicate ids.
MAX_FILTER_BLOCKS = 2**20


class DeduplicatedBatch(NamedTuple):
    """The new ``rows`` of a batch, and the state to commit with their output.

    Reading the rows rescans the batch but does not shuffle.
    """

    rows: DataFrame
    tables: dict[str, TableWrite]


def deduplicate_batch(
    batch: DataFrame, row_id: str, store: Store, consumer: str
) -> DeduplicatedBatch:
    """Return one row for each ``row_id``, including null, that ``consumer`` hasn't committed yet.

    Seen ids are retained indefinitely in a store table, since duplicates can arrive arbitrarily
    late. Spark's state store would cost a lookup and a write per row in a growing database. Instead,
    each batch is anti-joined to the seen ids in its range, and deduplicated before the shuffle.

    A large batch first counts just its ids with the seen ids, and shuffles only possible duplicates.
    """
    table = f"delivered/{consumer}"
    ids = batch.select(row_id)
    seen_ids = (
        _filter_ids_to_batch_range(store.read(table), batch, row_id)
        if table in store
        else ids.limit(0)
    )
    candidates_df, unique_dfs = batch, []
    if not fits_broadcast(batch):
        duplicate_ids = stage(_find_duplicate_ids(ids, seen_ids, row_id))
        seen_ids = duplicate_ids.filter("_delivered").select(row_id)
        bloom_filter = BloomTable.build(duplicate_ids, row_id)
        if bloom_filter.block_count <= MAX_FILTER_BLOCKS:
            bloom_filter = replace(
                bloom_filter, blocks=F.broadcast(stage(bloom_filter.blocks))
            )
            flagged_df = bloom_filter.test(batch, row_id, "_doubtful")
            candidates_df = flagged_df.filter("_doubtful").drop("_doubtful")
            unique_dfs = [flagged_df.filter("NOT _doubtful").drop("_doubtful")]

    same_id = F.col(row_id).eqNullSafe(F.col("_earlier"))
    deduplicated_df = candidates_df.dropDuplicates([row_id]).join(
        seen_ids.toDF("_earlier"), same_id, "left_anti"
    )
    new_df = union_all([stage(deduplicated_df), *unique_dfs])
    return DeduplicatedBatch(new_df, {table: Append(new_df.select(row_id))})


def _find_duplicate_ids(ids: DataFrame, seen_ids: DataFrame, row_id: str) -> DataFrame:
    """Return ``ids`` that repeat or are in ``seen_ids``, flagging the latter as ``_delivered``."""
    all_ids = union_all([ids, seen_ids.withColumn("_delivered", F.lit(True))])
    counts = all_ids.groupBy(row_id).agg(
        F.count("*").alias("_copies"), F.bool_or("_delivered").alias("_delivered")
    )
    # Cast back to the batch's type: hashes depend on the type, and the union may have widened it.
    cast_id = F.col(row_id).cast(ids.schema[row_id].dataType)
    return counts.filter("_copies > 1").select(cast_id, "_delivered")


def _filter_ids_to_batch_range(
    stored: DataFrame, batch: DataFrame, row_id: str
) -> DataFrame:
    """Return a superset of the ``stored`` ids that occur in the batch, limited to its id range."""
    is_null = F.isnull(row_id)
    min_id, max_id, null_count = batch.agg(
        F.min(row_id), F.max(row_id), F.count_if(is_null)
    ).first()
    in_range = F.col(row_id).between(min_id, max_id)
    return prefilter_by_keys(
        stored.filter(in_range | is_null if null_count else in_range), batch, [row_id]
    )
