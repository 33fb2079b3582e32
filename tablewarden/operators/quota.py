"""Enforce per-owner quotas by admitting requests in order while usage is below the limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.statements import SEQ
from tablewarden.operators import screening
from tablewarden.operators.relational import union_all
from tablewarden.plans.ordered import (
    MIN_LONG_SQL,
    RunningAggregate,
    with_preceding_aggregates,
)
from tablewarden.plans.skew import prefilter_by_keys, get_shuffle_partitions
from tablewarden.plans.staging import stage

HELD = "held"
LIMIT = "quota"
EXCEEDED = "quota_exceeded"

_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def reject_over_quota(
    requests: DataFrame,
    usage: DataFrame,
    owner_col: str,
    order_col: str,
    default_limit: int,
) -> DataFrame:
    """Reject screened requests as ``quota_exceeded`` once their owner has reached its quota.

    ``usage`` has one row per known owner, with ``held`` and ``quota``. A null quota admits
    nothing; an unknown owner starts with zero usage and ``default_limit``. Each output row has its
    owner's ``quota`` and the ``held`` count after the request.
    """
    usage = prefilter_by_keys(usage, requests, [owner_col])
    initial_usage = usage.selectExpr(
        owner_col, f"{MIN_LONG_SQL} AS `{order_col}`", HELD, LIMIT, "0 AS _kind"
    )
    timeline = union_all(
        [
            screening.with_status_columns(requests).withColumn("_kind", F.lit(1)),
            initial_usage,
        ]
    )
    increment = screening.is_accepted().cast("long") * F.col("_kind")
    usage_aggs = {name: RunningAggregate(F.max, F.col(name)) for name in (HELD, LIMIT)}
    aggregated = with_preceding_aggregates(
        timeline,
        [owner_col],
        [order_col, "_kind"],
        like=requests,
        _earlier=RunningAggregate(F.sum, increment),
        **usage_aggs,
    )
    with_usage = aggregated.filter("_kind = 1").withColumns(
        {
            LIMIT: F.expr(f"IF({HELD} IS NULL, {int(default_limit)}, {LIMIT})"),
            HELD: F.expr(f"coalesce({HELD}, 0L)"),
            "_earlier": F.expr("coalesce(_earlier, 0L)"),
        }
    )
    capacity_sql = f"greatest(coalesce({LIMIT}, 0) - {HELD}, 0L)"
    screened = screening.reject_where(
        with_usage, F.expr(f"_earlier >= {capacity_sql}"), EXCEEDED
    )
    usage_after = F.expr(f"{HELD} + least(_earlier, {capacity_sql})") + increment
    return screened.withColumn(HELD, usage_after).drop("_earlier", "_kind")


def filter_within_quota(
    requests: DataFrame,
    usage: DataFrame,
    owner_col: str,
    order_col: str,
    default_limit: int,
) -> DataFrame:
    """Return the requests that ``reject_over_quota`` would admit, in a single pass.

    No owner can be admitted more requests than the highest quota. Each of a bounded number of tasks
    therefore keeps only that many per owner before the shuffle, so hot keys need no skew detection
    or salting.
    """
    max_quota = max(usage.agg(F.max(LIMIT)).first()[0] or 0, default_limit)
    conf = requests.sparkSession.conf
    if max_quota > int(conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        conf.set(_WINDOW_GROUP_LIMIT_CONF, max_quota)
    valid_requests = screening.accepted(requests).coalesce(
        get_shuffle_partitions(requests)
    )
    row_number = F.row_number().over(Window.partitionBy(owner_col).orderBy(order_col))
    candidates = valid_requests.withColumn("_place", row_number).filter(
        F.col("_place") <= max_quota
    )
    capacity_sql = f"IF({HELD} IS NULL, {int(default_limit)}, {LIMIT} - {HELD})"
    with_usage = candidates.join(
        prefilter_by_keys(usage, requests, [owner_col]), owner_col, "left"
    )
    return with_usage.filter(f"_place <= {capacity_sql}").select(valid_requests.columns)


def admit_with_quota_changes(
    requests: DataFrame,
    usage: DataFrame,
    releases: DataFrame,
    limit_changes: DataFrame,
    owner_col: str,
    default_limit: int,
    by_seq: bool = False,
) -> DataFrame:
    """Admit or reject requests that are interleaved with slot releases and limit changes.

    Requests, releases and limit changes have ``owner_col`` and ``seq`` and must be deduplicated;
    limit changes also have ``quota``. Requests sort last on equal seq. Returns the requests with
    an ``admitted`` flag and the values of ``held`` and ``quota`` just before each one.

    Set ``by_seq`` if request seqs are unique and the result doesn't need ``owner_col``. After the
    first pass, the seq of each owner's first request then serves as a compact surrogate key.

    Between limit changes, capacity (``room``) never decreases. Once it reaches its historical peak,
    the owner can't be over its limit, and the rejection count is a running maximum. Requests
    therefore fall into a few *segments* (``stretch``): one per limit change, plus one per slot by
    which that change lowered the limit. Only the segments are scanned sequentially, once;
    individual requests and releases never are.
    """
    request_state = _with_quota_state(
        requests, usage, releases, limit_changes, owner_col, default_limit, by_seq
    )
    with_peak = with_preceding_aggregates(
        request_state, [owner_col], [SEQ], peak=RunningAggregate(F.max, F.col("room"))
    )
    segment_key = F.expr(
        f"struct(period, IF(room < peak, room, {2**63 - 1}L) AS level)"
    )
    request_state = stage(
        with_peak.withColumn("stretch", segment_key).drop("period", "peak")
    )
    segments = request_state.groupBy(owner_col, "stretch").agg(
        F.min(SEQ).alias(SEQ),
        F.min("asked").alias("asked"),
        F.count("*").alias("size"),
        F.expr("min(room - asked) + max(asked) AS ceiling"),
    )
    segment_starts = stage(_with_prior_admitted_count(segments, owner_col))
    timeline = union_all(
        [
            segment_starts.selectExpr("*", "0 AS _kind", "asked - total AS refused"),
            request_state.selectExpr("*", "1 AS _kind", "asked + 1 - room AS refused"),
        ]
    )
    aggregated = with_preceding_aggregates(
        timeline,
        [owner_col],
        [SEQ, "_kind"],
        like=request_state,
        _opening=RunningAggregate(F.max, F.col("total")),
        _most=RunningAggregate(F.max, F.struct("stretch", "refused")),
    )
    prior_admitted_sql = "greatest(_opening, asked - _most.refused)"
    decisions = aggregated.filter("_kind = 1").selectExpr(
        SEQ,
        owner_col,
        f"{HELD} + {prior_admitted_sql} AS {HELD}",
        LIMIT,
        f"{prior_admitted_sql} < room AS admitted",
    )
    return decisions.drop(owner_col) if by_seq else decisions


def compute_updated_usage(
    admitted: DataFrame,
    usage: DataFrame,
    releases: DataFrame,
    limit_changes: DataFrame,
    owner_col: str,
    default_limit: int,
) -> DataFrame:
    """Return the ``usage`` after these events, for the next ``admit_with_quota_changes`` call."""
    quota_setting_sql = f"struct({SEQ}, {LIMIT}) AS _setting"
    events = union_all(
        [
            usage.withColumn(SEQ, F.expr(MIN_LONG_SQL)).selectExpr(
                owner_col, HELD, quota_setting_sql
            ),
            limit_changes.selectExpr(owner_col, quota_setting_sql),
            releases.selectExpr(owner_col, f"-1L AS {HELD}"),
            admitted.selectExpr(owner_col, f"1L AS {HELD}"),
        ]
    )
    return events.groupBy(owner_col).agg(
        F.expr(f"coalesce(sum({HELD}), 0L) AS {HELD}"),
        F.expr(
            f"IF(count(_setting) = 0, {int(default_limit)}, max(_setting).{LIMIT}) AS {LIMIT}"
        ),
    )


def _with_quota_state(
    requests: DataFrame,
    usage: DataFrame,
    releases: DataFrame,
    limit_changes: DataFrame,
    owner_col: str,
    default_limit: int,
    by_seq: bool,
) -> DataFrame:
    """Return each request with its owner's quota state at that point, ignoring admissions.

    The state consists of ``held`` (stored items not yet released), ``quota`` (the current limit),
    ``room`` (remaining capacity), ``asked`` (the number of earlier requests) and ``period`` (the
    number of earlier limit changes).
    """
    events = stage(
        union_all(
            [
                usage.selectExpr(
                    owner_col, f"{MIN_LONG_SQL} AS {SEQ}", "0 AS _kind", HELD, LIMIT
                ),
                limit_changes.selectExpr(owner_col, SEQ, "1 AS _kind", LIMIT),
                releases.selectExpr(owner_col, SEQ, "2 AS _kind", f"-1L AS {HELD}"),
                requests.selectExpr(owner_col, SEQ, "3 AS _kind"),
            ]
        )
    )
    seq_sql = f"coalesce({SEQ}, {MIN_LONG_SQL})"
    aggregated = with_preceding_aggregates(
        events,
        [owner_col],
        [SEQ, "_kind"],
        _stored=RunningAggregate(F.sum, F.col(HELD)),
        _setting=RunningAggregate(
            F.max, F.expr(f"IF(_kind < 2, struct({SEQ}, _kind, {LIMIT}), NULL)")
        ),
        _asked=RunningAggregate(F.sum, F.expr("bigint(_kind = 3)")),
        _changes=RunningAggregate(F.sum, F.expr("bigint(_kind = 1)")),
        _first=RunningAggregate(F.min, F.expr(f"IF(_kind = 3, {seq_sql}, NULL)")),
    )
    request_state = aggregated.filter("_kind = 3").selectExpr(
        f"coalesce(_first, {seq_sql}) AS `{owner_col}`" if by_seq else owner_col,
        SEQ,
        f"coalesce(_stored, 0L) AS {HELD}",
        f"IF(_setting IS NULL, {int(default_limit)}, _setting.{LIMIT}) AS {LIMIT}",
        "coalesce(_asked, 0L) AS asked",
        "coalesce(_changes, 0L) AS period",
    )
    return stage(
        request_state.selectExpr("*", f"greatest({LIMIT} - {HELD}, 0L) AS room")
    )


def _with_prior_admitted_count(segments: DataFrame, owner_col: str) -> DataFrame:
    """Add ``total``, the number of the owner's requests admitted before each segment.

    Each segment increases the running total by its ``size``, capped at its ``ceiling``.
    """

    def add_running_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            totals = []
            columns = batch.select(["asked", "size", "ceiling"]).to_pydict().values()
            for prior_requests, size, ceiling in zip(*columns):
                # Reset the total at an owner's first segment, which has no prior requests.
                totals.append(total if prior_requests else 0)
                total = max(totals[-1], min(totals[-1] + size, ceiling))
            yield batch.append_column("total", pa.array(totals, pa.int64()))

    sorted_segments = segments.repartition(owner_col).sortWithinPartitions(
        owner_col, "asked"
    )
    return sorted_segments.mapInArrow(
        add_running_totals, segments.withColumn("total", F.col("asked")).schema
    )
