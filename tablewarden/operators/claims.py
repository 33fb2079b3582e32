"""Resolve conflicts between atomic statements that claim the same unique values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.graphs import connected_components
from tablewarden.operators.relational import (
    lookup,
    semi_join,
    anti_join,
    union_all,
    with_match_flag,
)
from tablewarden.plans.ordered import MIN_LONG_SQL
from tablewarden.plans.skew import fits_broadcast
from tablewarden.plans.staging import LoopState, stage, stage_with_count

# If this many parallel passes fail to halve the pending claims, assume long dependency chains.
MAX_SLOW_PASSES = 3
# Up to this many contested claims, a sequential replay is faster than a parallel pass.
FEW_CLAIMS = 20_000

_CLAIM_POSITION = "struct(claimant, step)"
_IS_HEAD = "(claimant = head.claimant AND step = head.step)"


def find_rejected_claimants(
    claims: DataFrame, releases: DataFrame | None = None
) -> DataFrame:
    """Process claimants atomically in ascending order and return those that are rejected.

    ``claims`` has an integer ``claimant`` and an ``item``. A claimant is rejected if any item it
    claims is already held; a rejected claimant acquires and releases nothing.

    With ``releases``, both tables also have a ``step`` (the order within a claimant) and a
    ``holder``. A claim acquires its item for that holder, and a release frees everything the holder
    has acquired so far. Items held initially use ``MIN_LONG_SQL`` as their claimant.

    Only contested items are considered. Each pass accepts the claimants at the head of all their
    queues and rejects those they block, which resolves a hot item in one pass. Long dependency
    chains that remain are split into independent groups, which are each replayed once, in
    parallel. The number of rows written is therefore linear in the number of claims.
    """
    if releases is None:
        null_until = "CAST(NULL AS struct<claimant: bigint, step: bigint>) AS until"
        claims = claims.selectExpr("*", "0L AS step", "claimant AS holder", null_until)
        claims = claims.withColumn("certain", F.lit(True))
    state = LoopState()
    pending, count = stage_with_count(_queue_contested_claims(claims), state.advance)
    rejected_dfs = [pending.select("claimant").limit(0)]
    is_small = count <= FEW_CLAIMS and (releases is None or fits_broadcast(releases))
    if count and not is_small and releases is not None:
        pending = state.advance(
            _queue_contested_claims(
                state.advance(_with_release_bounds(pending, releases))
            )
        )
    slow_passes = MAX_SLOW_PASSES if is_small else 0
    while count and slow_passes < MAX_SLOW_PASSES:
        resolved = stage(_resolve_queue_heads(pending))
        rejected_dfs.append(resolved.filter("lost").select("claimant"))
        remaining = lookup(pending, resolved, "claimant").filter(
            "lost IS NULL OR NOT (lost OR certain)"
        )
        prev_count = count
        pending, count = stage_with_count(
            _queue_contested_claims(remaining.drop("lost"), like=pending), state.advance
        )
        slow_passes += (
            MAX_SLOW_PASSES
            if count == prev_count or count <= FEW_CLAIMS
            else count > prev_count / 2
        )
    if count:
        if releases is not None:
            releases = anti_join(
                semi_join(releases, pending, "holder"),
                union_all(rejected_dfs),
                "claimant",
            )
        label_groups = (
            _label_single_group if count <= FEW_CLAIMS else _label_connected_groups
        )
        rejected_dfs.append(stage(_replay_events(label_groups(pending, releases))))
    return union_all(rejected_dfs)


def _queue_contested_claims(
    claims: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return contested claims with the ``head`` claim and ``last`` claimant of each item queue."""
    claims = claims.drop("head", "last")
    head = F.struct(
        [name for name in ("claimant", "step", "until") if name in claims.columns]
    )
    queues = claims.groupBy("item").agg(
        F.min(head).alias("head"),
        F.max("claimant").alias("last"),
        F.count("*").alias("length"),
    )
    return lookup(
        claims, queues.filter("length > 1").drop("length"), "item", "inner", like
    )


def _with_release_bounds(claims: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``until``, the earliest position at which a granted claim can end, or null if never.

    The bound is exact (``certain``) unless it depends on a claimant that may still be rejected.
    """
    release_ranges = releases.groupBy("holder").agg(
        F.expr(f"min({_CLAIM_POSITION}) AS earliest"),
        F.expr(f"max({_CLAIM_POSITION}) AS latest"),
    )
    until = F.expr(
        f"CASE WHEN earliest > {_CLAIM_POSITION} THEN earliest WHEN latest > {_CLAIM_POSITION} THEN {_CLAIM_POSITION} END"
    )
    bounded = lookup(claims, release_ranges, "holder").withColumns(
        {"until": until, "by": until["claimant"]}
    )
    bounded = with_match_flag(
        bounded, claims.selectExpr("claimant AS by"), "by", "open"
    )
    is_certain = F.expr(
        f"until IS NULL OR (until != {_CLAIM_POSITION} AND (by = claimant OR NOT open))"
    )
    return bounded.select(*claims.columns, "until", is_certain.alias("certain"))


def _resolve_queue_heads(pending: DataFrame) -> DataFrame:
    """Accept claimants that head all their queues; mark as ``lost`` those they block or that self-conflict."""
    head_status = pending.groupBy("claimant").agg(
        F.expr(f"NOT every({_IS_HEAD}) AS lost")
    )
    accepted = head_status.filter("NOT lost")
    blocked = pending.filter(
        f"NOT {_IS_HEAD} AND (head.until IS NULL OR {_CLAIM_POSITION} < head.until)"
    )
    blocked = blocked.selectExpr("claimant", "head.claimant AS ahead")
    blocked = with_match_flag(
        blocked, accepted.toDF("ahead", "lost"), "ahead", "won", unique=True
    )
    rejected = blocked.filter("won OR ahead = claimant").selectExpr(
        "claimant", "true AS lost"
    )
    return union_all([accepted, rejected.distinct()])


def _label_single_group(pending: DataFrame, releases: DataFrame | None) -> DataFrame:
    events = pending if releases is None else union_all([pending, releases])
    return events.withColumn("label", F.lit(0))


def _label_connected_groups(
    pending: DataFrame, releases: DataFrame | None
) -> DataFrame:
    """Return claims and releases with a ``label`` shared by all events that can affect each other.

    Node IDs are hashes. A collision is harmless: the two groups are just replayed as one.
    """
    holder_hash = "xxhash64('holder', holder)"
    event_dfs = [pending]
    undecided_dfs = [pending.filter(f"claimant != {MIN_LONG_SQL}")]
    if releases is not None:
        event_dfs.append(stage(releases))
        undecided_dfs.append(semi_join(event_dfs[-1], pending, "claimant"))
    edge_dfs = [
        pending.selectExpr(f"{holder_hash} AS a", "xxhash64('item', item) AS b")
    ]
    edge_dfs += [
        df.selectExpr(f"{holder_hash} AS a", "xxhash64(claimant) AS b")
        for df in undecided_dfs
    ]
    labels = connected_components(union_all(edge_dfs))
    return lookup(
        union_all(event_dfs).withColumn("node", F.expr(holder_hash)),
        labels,
        "node",
        "inner",
    )


def _replay_events(events: DataFrame) -> DataFrame:
    """Replay each group in order to find rejected claimants, evicting items after their last claim."""

    def replay_group(group: Iterable[tuple]) -> Iterator[int]:
        holds, releases = {}, {}
        for claimant, claimant_events in groupby(group, itemgetter(1)):
            new_holds = {}
            new_releases = {}
            items_to_evict = []
            can_commit = True
            for _, _, step, holder, item, last_claimant in claimant_events:
                if item is None:
                    new_releases[holder] = claimant, step
                    continue
                if hold := new_holds.get(item) or holds.get(item):
                    prev_holder, acquired_at = hold
                    can_commit &= (
                        new_releases.get(
                            prev_holder, releases.get(prev_holder, acquired_at)
                        )
                        > acquired_at
                    )
                new_holds[item] = holder, (claimant, step)
                if last_claimant == claimant:
                    items_to_evict.append(item)
            if can_commit:
                holds.update(new_holds)
                releases.update(new_releases)
            else:
                yield claimant
            for item in items_to_evict:
                holds.pop(item, None)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        rejected = (
            claimant
            for _, group in groupby(rows, itemgetter(0))
            for claimant in replay_group(group)
        )
        while chunk := list(islice(rejected, 10_000)):
            yield pa.record_batch({"claimant": pa.array(chunk, pa.int64())})

    ordered = events.select("label", "claimant", "step", "holder", "item", "last")
    ordered = ordered.repartition("label").sortWithinPartitions(
        "label", "claimant", "step"
    )
    return ordered.mapInArrow(replay_partition, "claimant bigint")
