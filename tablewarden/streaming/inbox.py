"""Backfill a stream by delivering stored feeds to inbox folders in chunks."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from tablewarden.operators.relational import union_all
from tablewarden.plans.ordered import block_cutter
from tablewarden.plans.skew import estimate_input_bytes, get_shuffle_partitions
from tablewarden.plans.staging import run_concurrently
from tablewarden.sources import files
from tablewarden.sources.datasets import write_partitioned

MIN_CHUNKS = 3
CHUNK_BYTES_PER_PARTITION = 128 * 1024**2


def deliver(
    feeds: Mapping[str, DataFrame], order: str, folder: str
) -> Iterator[dict[str, str]]:
    """Move the next chunk of each feed into its inbox under ``folder`` and yield the inbox paths.

    Chunks are ranges of ``order`` shared by all feeds, each sized for one wave of shuffle tasks.
    They are written once and recorded in a manifest in ``folder``, so a restart reuses them.
    """
    order_df = union_all(feed.select(order) for feed in feeds.values())
    spark = order_df.sparkSession
    manifest_path = f"{folder}/pieces.json"
    if not files.exists(spark, manifest_path):
        chunk_bytes = CHUNK_BYTES_PER_PARTITION * get_shuffle_partitions(order_df)
        num_chunks = max(
            MIN_CHUNKS, math.ceil(estimate_input_bytes(order_df) / chunk_bytes)
        )
        bucketizer = block_cutter(order_df, order, num_chunks, "piece")

        def write_chunks(feed: DataFrame) -> list[str]:
            chunked_df = feed.withColumn("piece", feed["piece"].cast("int"))
            partitions = write_partitioned(
                chunked_df, folder, "piece", [*map(str, range(num_chunks))]
            )
            return [partition.paths[0] for partition in partitions.values()]

        chunks = run_concurrently(
            spark, write_chunks, [*map(bucketizer.transform, feeds.values())]
        )
        files.create_text_file(
            spark, manifest_path, json.dumps(dict(zip(feeds, chunks)))
        )

    chunks = json.loads(files.read_text(spark, manifest_path))
    inboxes = {name: f"{folder}/inbox/{name}" for name in chunks}
    for chunk_index, chunk_paths in enumerate(zip(*chunks.values())):
        for chunk_path, inbox in zip(chunk_paths, inboxes.values()):
            if files.exists(spark, chunk_path):
                files.move(spark, chunk_path, f"{inbox}/{chunk_index}")
        yield inboxes
