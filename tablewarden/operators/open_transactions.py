"""Persist open transactions in store tables between batches of a change feed."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tablewarden.functions.statements import is_op, deduplicate_feed
from tablewarden.operators import transactions
from tablewarden.operators.relational import semi_join, anti_join
from tablewarden.operators.transactions import TXN
from tablewarden.plans.skew import filter_to_batch_range
from tablewarden.plans.staging import stage
from tablewarden.sources.feeds import filter_new_rows
from tablewarden.sources.store import Append, Store, TableWrite


class TransactionProgress(NamedTuple):
    """A batch's transaction state, and the ``tables`` and ``counters`` to commit with its output.

    ``writes`` contains the batch's new writes, including duplicates, plus the buffered writes of
    transactions it ends. ``ends`` lists the transactions involved that have ended, in this batch
    or an earlier one.
    """

    writes: DataFrame
    ends: DataFrame
    tables: dict[str, TableWrite]
    counters: dict[str, int]

    @property
    def committed(self) -> DataFrame:
        """All writes of the transactions committed in this batch, with ``commit_seq``."""
        return transactions.get_committed_statements(self.writes, self.ends)


def merge_pending_writes(
    batch: DataFrame, store: Store, reader: str
) -> TransactionProgress:
    """Merge a batch with the writes buffered for ``reader``. Batches must arrive in seq order.

    Writes of an open transaction are appended to a table once and read back only when it ends, so
    large or long-running transactions add no cost to the batches in between. Redelivered rows are
    skipped, so the same writes are committed however the feed is split into batches.
    """
    pending_table = f"held_writes/{reader}"
    ended_table = f"ended_transactions/{reader}"
    new_rows, counters = filter_new_rows(batch, store, reader)
    writes = batch_writes = new_rows.filter(is_op(*transactions.WRITE_OPS))
    if ended_table not in store:
        written_ends = store.write(
            ended_table, transactions.get_transaction_ends(new_rows)
        )
        ends = written_ends.read(store.spark)
    else:
        prior_ends = stage(
            semi_join(
                filter_to_batch_range(store.read(ended_table), new_rows, TXN),
                new_rows,
                TXN,
            )
        )
        new_ends = anti_join(
            transactions.get_transaction_ends(new_rows), prior_ends, TXN, unique=True
        )
        written_ends = store.write(ended_table, new_ends)
        ends = written_ends.read(store.spark)
        buffered_writes = semi_join(
            filter_to_batch_range(store.read(pending_table), ends, TXN),
            ends,
            TXN,
            unique=True,
        )
        writes = batch_writes.unionByName(buffered_writes)
        ends = ends.unionByName(prior_ends)
    pending_writes = deduplicate_feed(anti_join(batch_writes, ends, TXN, unique=True))
    return TransactionProgress(
        writes,
        ends,
        {pending_table: Append(pending_writes), ended_table: Append(written_ends)},
        counters,
    )
