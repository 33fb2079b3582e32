"""Transactions: groups of statements that are applied atomically."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import first_match
from tablewarden.functions.statements import ASSIGNED, OP, SEQ, is_op, deduplicate_feed
from tablewarden.operators.constraints import add_foreign_key, validate_table
from tablewarden.operators.relational import lookup, union_all
from tablewarden.operators.replay import StatementEffects, with_existence_flag
from tablewarden.operators.rules import get_guard_violation
from tablewarden.operators.spec import ForeignKey, UpdateGuard, TableSpec
from tablewarden.plans.ordered import RunningAggregate, with_preceding_aggregates
from tablewarden.plans.staging import stage

TXN = "txn_id"
COMMIT_SEQ = "commit_seq"
COMMIT_ORDER = (COMMIT_SEQ, SEQ)
WRITE_OPS = ("insert", "update", "delete")

Tables = Mapping[str, DataFrame]


def get_transaction_ends(feed: DataFrame) -> DataFrame:
    """Return ``end_seq`` and ``committed`` for each completed transaction.

    A transaction ends at its first commit or rollback.
    """
    txn_ends = feed.filter(is_op("commit", "rollback")).groupBy(TXN)
    return txn_ends.agg(
        F.min(SEQ).alias("end_seq"), F.min_by(is_op("commit"), SEQ).alias("committed")
    )


def with_transaction_ends(
    feed: DataFrame, txn_ends: DataFrame | None = None
) -> DataFrame:
    """Return the writes that precede their transaction's ``end_seq`` (null if it is still open)."""
    txn_ends = get_transaction_ends(feed) if txn_ends is None else txn_ends
    writes = lookup(feed.filter(is_op(*WRITE_OPS)), txn_ends, TXN)
    return writes.filter(f"end_seq IS NULL OR {SEQ} < end_seq")


def get_committed_statements(
    feed: DataFrame, txn_ends: DataFrame | None = None
) -> DataFrame:
    """Return the writes of committed transactions, with ``commit_seq`` for ordering."""
    writes = with_transaction_ends(feed, txn_ends).filter("committed").drop("committed")
    return writes.withColumnRenamed("end_seq", COMMIT_SEQ)


def validate_transactions(
    feed: DataFrame, table: DataFrame, key: str, guards: Sequence[UpdateGuard]
) -> DataFrame:
    """Validate each transaction in isolation against the stored table.

    An update fails if it violates a guard. An insert fails if its key is null or already exists,
    accounting for earlier statements in the same transaction. Returns ``statement_count``,
    ``failed_seq`` and ``outcome`` (failed, committed, rolled_back or open).
    """
    feed = feed.select(TXN, SEQ, OP, ASSIGNED, key)
    writes = stage(deduplicate_feed(with_transaction_ends(feed).select(feed.columns)))
    inserts_and_deletes = writes.filter(is_op("insert", "delete"))
    key_violations = with_existence_flag(
        inserts_and_deletes, table, key, StatementEffects.standard([]), within=[TXN]
    ).filter(is_op("insert") & (F.isnull(key) | F.col("present")))
    guard_violation_seq = F.when(get_guard_violation(guards).isNotNull(), F.col(SEQ))
    end_seq = F.when(is_op("commit", "rollback"), F.col(SEQ))
    events = union_all(
        [
            feed.select(
                TXN, end_seq.alias("end_seq"), is_op("commit").alias("committed")
            ),
            writes.select(TXN, SEQ, guard_violation_seq.alias("failed_seq")),
            key_violations.select(TXN, F.col(SEQ).alias("failed_seq")),
        ]
    )
    committed = F.min_by("committed", "end_seq")
    failed_seq = F.min("failed_seq")
    outcomes = {
        "failed": failed_seq.isNotNull(),
        "committed": committed,
        "rolled_back": ~committed,
    }
    return events.groupBy(TXN).agg(
        F.count(SEQ).alias("statement_count"),
        failed_seq.alias("failed_seq"),
        first_match(outcomes, "open").alias("outcome"),
    )


def find_write_conflicts(feed: DataFrame, key: str) -> DataFrame:
    """Find transactions that write to a row already written by another open transaction.

    Returns the ``seq`` of the transaction's first write to the row, and the conflicting writer
    (lock holder) that ends last: ``holder_txn_id``, ``held_until`` (null if it never ends) and
    ``holder_committed``. Reporting only one holder avoids pairwise output for contended rows.
    """
    writes = with_transaction_ends(feed.select(TXN, SEQ, OP, key)).filter(
        F.isnotnull(key)
    )
    first_writes = stage(
        writes.groupBy(key, TXN, "end_seq", "committed").agg(F.min(SEQ).alias(SEQ))
    )
    holder_struct = F.struct(
        F.isnull("end_seq").alias("open"), "end_seq", TXN, "committed"
    )
    with_holder = with_preceding_aggregates(
        first_writes, [key], [SEQ], holder=RunningAggregate(F.max, holder_struct)
    )
    return with_holder.filter(f"holder.open OR holder.end_seq > {SEQ}").selectExpr(
        SEQ,
        TXN,
        f"`{key}`",
        f"holder.{TXN} AS holder_txn_id",
        "holder.end_seq AS held_until",
        "coalesce(holder.committed, false) AS holder_committed",
    )


def apply_batch(
    tables: Tables,
    steps: Iterable[Callable[[Tables], Tables]],
    specs: Iterable[TableSpec] = (),
    links: Iterable[ForeignKey] = (),
) -> Tables:
    """Run steps in order, each on the results of earlier steps, and return the changed tables.

    Each step returns the tables it changes. Constraint checks are deferred to the end, so a later
    step may fix an earlier violation. If a step or check raises ``StatementRejectedError``, the
    caller's tables are unchanged, which effectively rolls back the batch.
    """
    changed = {}
    for step in steps:
        changed.update(
            {name: stage(df) for name, df in step({**tables, **changed}).items()}
        )
    final_tables = {**tables, **changed}
    for spec in specs:
        validate_table(final_tables[spec.name], spec)
    for fk in links:
        add_foreign_key(final_tables[fk.child], final_tables[fk.parent], fk)
    return changed
