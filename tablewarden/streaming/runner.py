"""Run a stream over all available input, committing each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tablewarden.plans.staging import staging_scope
from tablewarden.session import is_local, lent_settings
from tablewarden.sources.store import Store, TableWrite

BATCH_BYTES_SETTING = "spark.tablewarden.stream.maxBytesPerTrigger"

# Use RocksDB because state that never expires would outgrow Spark's default on-heap state store.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class BatchEffect:
    """The table writes and counter updates produced by one micro-batch."""

    tables: Mapping[str, TableWrite]
    counters: Mapping[str, int] = field(default_factory=dict)


def read_inbox(
    spark: SparkSession, inbox: str, schema: str, whole: bool = False
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in ``inbox`` and its subfolders.

    If the session sets ``BATCH_BYTES_SETTING``, a backlog is split by file time into batches of
    that size. With ``whole``, the limit is ignored and the backlog is read as one batch.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if not whole and (max_bytes := spark.conf.get(BATCH_BYTES_SETTING, None)):
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(inbox)


def stream_folder(store: Store, name: str) -> str:
    """Return the folder under the store root that holds a stream's working files."""
    return f"{store.root}/streams/{name}"


def make_idempotent_handler(
    store: Store, name: str, handler: Callable[[DataFrame], BatchEffect]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that commits each batch's changes with its batch id.

    Spark replays the last batch after a restart. If it was already committed, it is written to the
    noop sink, which rebuilds Spark's own state without changing any table.
    """
    counter = f"last_batch/{name}"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.counter(counter)
        if last_committed_id is not None and batch_id < last_committed_id:
            raise RuntimeError(
                f"The checkpoint of {name} is behind its store, so it was lost."
            )
        if batch_id == last_committed_id:
            batch.write.format("noop").mode("append").save()
            return
        with staging_scope(store.spark):
            effect = handler(batch)
            store.commit(effect.tables, {**effect.counters, counter: batch_id})

    return process_batch


def run_available_now(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame], BatchEffect],
    output_mode: str = "append",
) -> None:
    """Process all input since the last call, resuming from a checkpoint under the store root."""
    writer = (
        stream.writeStream.foreachBatch(make_idempotent_handler(store, name, handler))
        .outputMode(output_mode)
        .option("checkpointLocation", f"{stream_folder(store, name)}/checkpoint")
        .trigger(availableNow=True)
    )
    with lent_settings(stream.sparkSession, _state_settings(stream.sparkSession)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_settings(spark: SparkSession) -> dict[str, str]:
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local(spark):
        # Spark never coalesces state partitions, and each one is a separate RocksDB instance.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings
