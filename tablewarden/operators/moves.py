"""Replay a change feed in which updates may also change a row's key.

A key change succeeds only if the row exists and the target key is unused, which can depend on any
number of earlier key changes. Keys are therefore grouped into connected components, and each
group's inserts, deletes and key changes are scanned once, in order, using only their ids. This
determines which row each key refers to at any point. Column values, and all statements on other
keys, then go through the set-based ``replay``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, first_match
from tablewarden.functions.statements import SEQ, assigns
from tablewarden.operators.graphs import connected_components
from tablewarden.operators.mutations import WriteResult
from tablewarden.operators.relational import (
    get_latest_records,
    lookup,
    semi_join,
    anti_join,
    union_all,
)
from tablewarden.operators.replay import StatementEffects, replay
from tablewarden.plans.ordered import (
    MIN_LONG_SQL,
    RunningAggregate,
    with_preceding_aggregates,
)
from tablewarden.plans.staging import run_concurrently, stage

# Up to this many events, scanning them as one group is faster than computing connected components.
WALKED_TOGETHER = 200_000

# Identifies a row across key changes: its original key and the seq at which it was created.
_LIFECYCLE_ID = "_life"


def replay_with_key_changes(
    table: DataFrame,
    statements: DataFrame,
    key: str,
    new_key: str,
    effects: StatementEffects,
) -> WriteResult:
    """Apply the statements in seq order, like ``replay``, to a table with a bigint key.

    An update that assigns ``key`` sets its other columns first, then changes the key to ``new_key``
    unless that is null or already in use. Transitions are reported per key, so a key change appears
    as a delete and an insert. ``statements`` is read several times: stage it if it is expensive.
    """
    is_key_change = assigns(key) & (F.col(key) != F.col(new_key))
    links = statements.filter(is_key_change).select(
        F.col(key).alias("a"), F.col(new_key).alias("b")
    )
    if links.isEmpty():
        return replay(table, statements, key, effects)
    linked_keys = stage(
        links.select(F.explode(F.array("a", "b")).alias(key)).distinct()
    )
    unlinked_result = replay(
        table, anti_join(statements, linked_keys, key, unique=True), key, effects
    )
    linked_dfs = [
        semi_join(df, linked_keys, key, unique=True) for df in (table, statements)
    ]
    initial_rows, linked_statements = run_concurrently(
        table.sparkSession, stage, linked_dfs
    )

    event_type = first_match(
        {"enter": effects.creates, "leave": effects.removes, "move": is_key_change}
    )
    events = union_all(
        [
            initial_rows.selectExpr(f"{MIN_LONG_SQL} AS {SEQ}", "'enter' AS step", key),
            linked_statements.select(
                SEQ, event_type.alias("step"), key, new_key
            ).dropna(subset="step"),
        ]
    )
    key_history = stage(
        _get_lifecycle_transitions(_with_key_groups(events, links, key)).toDF(
            key, SEQ, _LIFECYCLE_ID
        )
    )
    rows_with_ids = initial_rows.withColumn(
        _LIFECYCLE_ID, _life(key, F.expr(MIN_LONG_SQL))
    )
    value_effects = StatementEffects(effects.sets, effects.creates)
    updated_rows = replay(
        rows_with_ids,
        _with_lifecycle_ids(linked_statements, key_history, key, effects),
        _LIFECYCLE_ID,
        value_effects,
    ).rows
    final_rows = (
        updated_rows.drop(key)
        .join(get_latest_records(key_history, key, SEQ), _LIFECYCLE_ID)
        .select(table.columns)
    )

    before, after = (
        df.select(key, F.struct(table.columns).alias(side))
        for side, df in (("before", initial_rows), ("after", final_rows))
    )
    return WriteResult(
        union_all(
            [anti_join(unlinked_result.rows, linked_keys, key, unique=True), final_rows]
        ),
        union_all(
            [unlinked_result.transitions, before.join(after, key, "full").drop(key)]
        ),
    )


def _with_key_groups(events: DataFrame, links: DataFrame, key: str) -> DataFrame:
    if events.count() <= WALKED_TOGETHER:
        return events.withColumn("_group", F.lit(0))
    groups = connected_components(links).select("node", "label").toDF(key, "_group")
    return lookup(events, stage(groups), key)


def _life(key: str, since: Column) -> Column:
    return F.struct(F.col(key).alias("origin"), since.alias("since"))


def _with_lifecycle_ids(
    statements: DataFrame, key_history: DataFrame, key: str, effects: StatementEffects
) -> DataFrame:
    """Add a lifecycle id to each statement: a new one for inserts, else the key's current one."""
    timeline = union_all(
        [statements, key_history.withColumn("_tenure", F.struct(SEQ, _LIFECYCLE_ID))]
    )
    timeline = timeline.withColumn("_after", F.isnotnull("_tenure"))
    latest_transition = RunningAggregate(F.max, F.col("_tenure"))
    aggregated = with_preceding_aggregates(
        timeline, [key], [SEQ, "_after"], like=statements, _held=latest_transition
    )
    lifecycle_id = if_else(
        effects.creates, _life(key, F.col(SEQ)), F.col("_held")[_LIFECYCLE_ID]
    )
    return stage(
        aggregated.filter("NOT _after").select(
            *statements.columns, lifecycle_id.alias(_LIFECYCLE_ID)
        )
    )


def _get_lifecycle_transitions(events: DataFrame) -> DataFrame:
    """Return each change of a key's lifecycle id with its seq. A null id means the key is unused."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_type = pa.int64()
        lifecycle_type = pa.struct({"origin": long_type, "since": long_type})
        schema = pa.schema({"key": long_type, "seq": long_type, "life": lifecycle_type})
        ids_by_key, current_group = {}, None
        for batch in batches:
            transitions = []
            for seq, event_type, key, new_key, group in zip(
                *batch.to_pydict().values()
            ):
                if group != current_group:
                    ids_by_key, current_group = {}, group
                if event_type == "enter" and key not in ids_by_key:
                    ids_by_key[key], changed_keys = {"origin": key, "since": seq}, [key]
                elif event_type == "leave" and ids_by_key.pop(key, None):
                    changed_keys = [key]
                elif (
                    event_type == "move"
                    and key in ids_by_key
                    and new_key not in ids_by_key
                ):
                    ids_by_key[new_key], changed_keys = ids_by_key.pop(key), [
                        key,
                        new_key,
                    ]
                else:
                    continue
                transitions += [
                    {"key": k, "seq": seq, "life": ids_by_key.get(k)}
                    for k in changed_keys
                ]
            yield pa.RecordBatch.from_pylist(transitions, schema)

    sorted_events = events.repartition("_group").sortWithinPartitions("_group", SEQ)
    return sorted_events.mapInArrow(
        scan_partition, "key long, seq long, life struct<origin:long,since:long>"
    )
