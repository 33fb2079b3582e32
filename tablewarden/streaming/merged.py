"""Read several feeds as one stream, with one checkpoint and one commit per batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.statements import SEQ
from tablewarden.operators.relational import union_all
from tablewarden.plans.staging import run_concurrently, stage, staging_scope
from tablewarden.sources import files
from tablewarden.sources.feeds import (
    compute_content_id,
    position_counter,
    filter_new_rows,
)
from tablewarden.sources.literals import create_empty_df
from tablewarden.sources.store import Store, TableWrite
from tablewarden.streaming.inbox import deliver
from tablewarden.streaming.repeats import deduplicate_batch
from tablewarden.streaming.runner import (
    BatchEffect,
    run_available_now,
    read_inbox,
    stream_folder,
)

Batch = Mapping[str, DataFrame]
BatchHandler = Callable[[Batch], BatchEffect]


class Feed(NamedTuple):
    """The schema of a feed's input files and the transformation to apply to its stream.

    If ``row_id`` is set, rows are deduplicated on that column with ``deduplicate_batch``.
    """

    schema: str
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    row_id: str | None = None


@dataclass(frozen=True)
class MergedStream:
    """A job's combined stream of ``feeds``. Handlers get each batch as one DataFrame per feed."""

    store: Store
    job: str
    feeds: Mapping[str, Feed]

    def follow(self, inbox: str, handler: BatchHandler) -> None:
        """Process all available files in ``inbox``, which has a subfolder named after each feed."""
        folders = {name: f"{inbox}/{name}" for name in self.feeds}
        for folder in folders.values():
            files.make_folder(self.store.spark, folder)
        self._drain(f"{self.job}/inbox", folders, handler, whole=False)

    def backfill(
        self, stored_feeds: Batch, order_column: str, handler: BatchHandler
    ) -> None:
        """Replay stored feeds in batches, each covering one ``order_column`` range in all feeds."""
        name = f"{self.job}/backfill-{compute_content_id(*stored_feeds.values())}"
        for folders in deliver(
            stored_feeds, order_column, stream_folder(self.store, name)
        ):
            self._drain(name, folders, handler, whole=True)

    def idle(self, handler: BatchHandler) -> None:
        """Run ``handler`` on an empty batch and commit the result, e.g. to expire buffered rows."""
        spark = self.store.spark
        with staging_scope(spark):
            batch = {
                name: f.prepare(create_empty_df(spark, f.schema))
                for name, f in self.feeds.items()
            }
            effect = handler(batch)
            self.store.commit(effect.tables, effect.counters)

    def _drain(
        self, name: str, folders: Mapping[str, str], handler: BatchHandler, whole: bool
    ) -> None:
        def read_feed(feed_name: str, feed: Feed) -> DataFrame:
            df = feed.prepare(
                read_inbox(self.store.spark, folders[feed_name], feed.schema, whole)
            )
            return df.select(F.struct("*").alias(feed_name))

        def process_batch(batch: DataFrame) -> BatchEffect:
            staged_df = stage(batch)
            feed_dfs = {}
            dedup_writes = {}
            for feed_name, feed in self.feeds.items():
                df = staged_df.filter(F.isnotnull(feed_name)).select(f"{feed_name}.*")
                if feed.row_id:
                    consumer = f"{self.job}/{feed_name}"
                    df, id_writes = deduplicate_batch(
                        df, feed.row_id, self.store, consumer
                    )
                    dedup_writes.update(id_writes)
                feed_dfs[feed_name] = df
            effect = handler(feed_dfs)
            return BatchEffect({**effect.tables, **dedup_writes}, effect.counters)

        run_available_now(
            union_all(read_feed(*entry) for entry in self.feeds.items()),
            self.store,
            name,
            process_batch,
        )


class OrderedBatch(NamedTuple):
    """Each feed's ``rows`` that are ready to process, and the state to commit with their output."""

    rows: Batch
    tables: dict[str, TableWrite]
    counters: dict[str, int]


def has_buffered_rows(store: Store, consumer: str) -> bool:
    """Return whether ``release_in_order`` may still have rows buffered for a consumer."""
    return bool(store.counter(f"holding/{consumer}"))


def release_in_order(
    batch: Batch, store: Store, consumer: str, in_step: bool
) -> OrderedBatch:
    """Release each seq of each feed once, and only after all feeds have reached it.

    Each feed must arrive in seq order. ``in_step`` means that no feed can still deliver a seq at or
    below one that another feed has delivered, so all rows are released. Otherwise, rows ahead of
    the slowest feed are buffered in a table for a later batch.
    """
    feed_consumers = {feed: f"{consumer}/{feed}" for feed in batch}
    increments = run_concurrently(
        store.spark,
        lambda feed: filter_new_rows(batch[feed], store, feed_consumers[feed]),
        batch,
    )
    counters = {
        name: value
        for increment in increments
        for name, value in increment.counters.items()
    }
    position_counters = map(position_counter, feed_consumers.values())
    positions = [
        counters.get(counter, store.counter(counter)) for counter in position_counters
    ]
    is_ready = (
        F.lit(in_step) if in_step or None in positions else F.col(SEQ) <= min(positions)
    )

    ready_dfs, tables = {}, {}
    for feed, (df, _) in zip(batch, increments):
        buffer_table = f"early_rows/{feed_consumers[feed]}"
        if has_buffered_rows(store, consumer):
            df = df.unionByName(store.read(buffer_table))
        if has_buffered_rows(store, consumer) or not in_step:
            tables[buffer_table] = df.filter(~is_ready)
        ready_dfs[feed] = df.filter(is_ready)
    return OrderedBatch(
        ready_dfs, tables, {**counters, f"holding/{consumer}": int(not in_step)}
    )
