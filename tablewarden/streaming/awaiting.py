"""Join a stream of child rows to a stream of parent rows that may arrive later.

This is a watermarked stream-stream outer join that keeps its state in store tables. Spark's
built-in join would keep all rows of a hot key in one task, silently drop rows that arrive behind
the watermark, and never emit the last buffered children once the streams end.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import first_match, is_true
from tablewarden.operators.relational import lookup, union_all
from tablewarden.plans.skew import hint_shuffle_hash, prefilter_by_keys
from tablewarden.sources.store import Append, Store, TableWrite

PARENT = "parent"
OUTCOME = "outcome"
ON_TIME = "on_time"
LATE = "late"
EXPIRED = "expired"


class JoinBatchResult(NamedTuple):
    """A batch's child rows with their outcomes (``judged``), and the state to commit with them.

    Rows with a null outcome are still pending and must overwrite ``waiting_table`` in the same
    commit. Reading ``judged`` runs the join, so write pending and resolved rows in one pass.
    """

    judged: DataFrame
    tables: dict[str, TableWrite]
    counters: dict[str, int]


@dataclass(frozen=True)
class BufferedJoin:
    """Join children to parents on ``key``, buffering each until ``wait`` after its ``child_time``.

    Parents must arrive in ``parent_time`` order, nulls first. Only the first parent per key is
    used, and it is retained indefinitely. The watermark is the latest parent time: a child whose
    deadline is before it can no longer be matched in time. Children may arrive in any order.
    """

    name: str
    key: str
    parent_time: str
    child_time: str
    wait: timedelta

    @property
    def waiting_table(self) -> str:
        """The name of the store table that buffers pending children."""
        return f"waiting/{self.name}"

    def step(
        self, store: Store, parents: DataFrame, children: DataFrame, ended: bool = False
    ) -> JoinBatchResult:
        """Process one batch of both streams. If they have ``ended``, unmatched children expire.

        A resolved child has an ``outcome``: ``on_time`` if its parent arrived by the child's time,
        ``late`` if it arrived within ``wait``, otherwise ``expired``, with a null ``parent``.
        New children are joined to all parents, and buffered children only to new parents.
        """
        parents_table = f"parents/{self.name}"
        watermark_counter = f"watermark/{self.name}"
        payload_columns = parents.drop(self.key, self.parent_time).columns
        first_parent = F.min(F.struct(self.parent_time, *payload_columns)).alias(PARENT)
        new_parents = (
            parents.dropna(subset=self.key).groupBy(self.key).agg(first_parent)
        )
        if parents_table in store:
            existing_keys = prefilter_by_keys(
                store.read(parents_table).select(self.key), parents, [self.key]
            )
            new_parents = new_parents.join(
                hint_shuffle_hash(existing_keys, parents), self.key, "left_anti"
            )
        written = store.write(parents_table, new_parents)
        new_parents = written.read(store.spark)
        all_parents = (
            union_all([store.read(parents_table), new_parents])
            if parents_table in store
            else new_parents
        )

        joined_dfs = [
            lookup(children, hint_shuffle_hash(all_parents, children), self.key)
        ]
        if self.waiting_table in store:
            joined_dfs.append(
                lookup(store.read(self.waiting_table), new_parents, self.key)
            )
        max_parent_time = F.greatest(
            F.max(F.unix_micros(self.parent_time)),
            F.lit(store.counter(watermark_counter)),
        )
        watermark = parents.agg(max_parent_time).first()[0]
        return JoinBatchResult(
            self._judged(union_all(joined_dfs), watermark, ended),
            {parents_table: Append(written)},
            {} if watermark is None else {watermark_counter: watermark},
        )

    def _judged(
        self, joined_df: DataFrame, watermark: int | None, ended: bool
    ) -> DataFrame:
        child_micros = F.unix_micros(self.child_time)
        has_parent = F.isnotnull(PARENT)
        parent_micros = F.unix_micros(F.col(PARENT)[self.parent_time])
        deadline = child_micros + self.wait // timedelta(microseconds=1)
        outcome = first_match(
            {
                ON_TIME: has_parent & ~is_true(parent_micros > child_micros),
                LATE: parent_micros <= deadline,
                EXPIRED: has_parent | F.lit(ended) | (deadline < F.lit(watermark)),
            }
        )
        parent = F.when(outcome != EXPIRED, F.col(PARENT))
        return joined_df.withColumns({OUTCOME: outcome, PARENT: parent})
