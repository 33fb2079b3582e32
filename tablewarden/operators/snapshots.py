"""Diff table snapshots and build the change history of a column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import first_match, is_true
from tablewarden.functions.hashes import row_hash
from tablewarden.functions.statements import OP, SEQ, assigns, is_op
from tablewarden.operators.mutations import CHANGE_TYPE
from tablewarden.operators.relational import union_all
from tablewarden.plans.ordered import (
    MIN_LONG_SQL,
    RunningAggregate,
    with_preceding_aggregates,
)
from tablewarden.plans.staging import stage

# The IDs of differing buckets are broadcast, so the bucket count must be bounded.
BUCKETS, MOST_BUCKETS = 2**16, 2**20

_BUCKET = "_bucket"


def diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys that differ between two snapshots, as ``added``, ``removed`` or ``changed``.

    The ``before`` and ``after`` columns are structs of non-key values, null if the row is absent.
    ``changed_columns`` lists the columns that differ in a changed row, using null-safe equality.
    """
    columns = [name for name in before.columns if name != key]
    joined = before.select(key, F.struct(columns).alias("before")).join(
        after.select(key, F.struct(columns).alias("after")), key, "full"
    )
    diff_exprs = [
        F.when(~F.expr(f"before.`{name}` <=> after.`{name}`"), name) for name in columns
    ]
    changed_columns = F.array_compact(F.array(diff_exprs))
    change_types = {
        "added": F.isnull("before"),
        "removed": F.isnull("after"),
        "changed": F.coalesce(*diff_exprs).isNotNull(),
    }
    return (
        joined.withColumn(CHANGE_TYPE, first_match(change_types))
        .filter(F.isnotnull(CHANGE_TYPE))
        .withColumn(
            "changed_columns", F.when(F.col(CHANGE_TYPE) == "changed", changed_columns)
        )
    )


class DiffCandidates(NamedTuple):
    """Each snapshot's rows in differing buckets. ``share`` is the fraction of buckets that differ."""

    before: DataFrame
    after: DataFrame
    share: float


def find_differing_buckets(
    before: DataFrame, after: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Return the IDs of the hash buckets that differ between two snapshots with unique keys.

    A bucket's digest is the XOR of its 128-bit row hashes, so rows that are equal in both
    snapshots cancel out. Rows are aggregated map-side, so only digests are shuffled.
    """
    unioned = union_all([before, after])
    high, low = (F.bit_xor(row_hash(seed, unioned.columns)) != 0 for seed in (0, 1))
    bucket_diffs = unioned.groupBy(_hash_bucket(key, num_buckets)).agg(
        (high | low).alias("differs")
    )
    return bucket_diffs.filter("differs").select(_BUCKET)


def find_diff_candidates(
    before: DataFrame, after: DataFrame, key: str, num_buckets: int = BUCKETS
) -> DiffCandidates:
    """Filter both snapshots during the scan to the buckets from ``find_differing_buckets``."""
    if not 0 < num_buckets <= MOST_BUCKETS:
        raise ValueError(f"There can be 1 to {MOST_BUCKETS} buckets.")
    differing_buckets = stage(find_differing_buckets(before, after, key, num_buckets))
    common_types = dict(union_all([before, after]).dtypes)

    def filter_candidates(df: DataFrame) -> DataFrame:
        df = df.select([df[name].cast(common_types[name]) for name in df.columns])
        bucketed = df.select("*", _hash_bucket(key, num_buckets))
        return bucketed.join(
            F.broadcast(differing_buckets), _BUCKET, "left_semi"
        ).select(df.columns)

    return DiffCandidates(
        filter_candidates(before),
        filter_candidates(after),
        differing_buckets.count() / num_buckets,
    )


def diff_by_digests(
    before: DataFrame, after: DataFrame, key: str, num_buckets: int = BUCKETS
) -> DataFrame:
    """Return the ``diff`` of two large, mostly equal snapshots, joining only differing buckets.

    Both are scanned twice, but only the rows from ``find_diff_candidates`` are shuffled. This is
    worthwhile when there are fewer changed keys than ``num_buckets``.
    """
    candidates = find_diff_candidates(before, after, key, num_buckets)
    return diff(candidates.before, candidates.after, key)


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).alias(_BUCKET)


def build_column_history(
    table: DataFrame, statements: DataFrame, key: str, column: str
) -> DataFrame:
    """Return the SCD Type 2 history of a column for each stored row, up to its first delete.

    Version 1 is the stored value. ``from_seq`` and ``to_seq`` bound each version, and are null
    where it is open-ended. An update that assigns the current value does not create a version.
    """
    value_expr = f"`{column}` AS _new"
    writes = statements.filter(assigns(column) | is_op("delete"))
    events = union_all(
        [
            table.selectExpr(f"`{key}`", f"{MIN_LONG_SQL} AS {SEQ}", value_expr),
            writes.selectExpr(f"`{key}`", SEQ, OP, value_expr).distinct(),
        ]
    )
    with_prior = with_preceding_aggregates(
        events,
        [key],
        [SEQ, OP],
        like=writes,
        _last=RunningAggregate(F.max, F.struct(SEQ, OP, "_new")),
        _stored=RunningAggregate(F.max, F.isnull(OP)),
        _deleted=RunningAggregate(F.max, is_true(is_op("delete"))),
    )
    closes_version = (
        f"_stored AND NOT _deleted AND ({OP} = 'delete' OR NOT (_new <=> _last._new))"
    )
    changes = stage(
        with_prior.filter(closes_version).select(key, SEQ, OP, "_new", "_last")
    )

    # Each change closes the previous version. The last leaves an open version unless it is a delete.
    closed_versions = with_preceding_aggregates(
        changes,
        [key],
        [SEQ],
        _turns=RunningAggregate(F.sum, F.lit(1)),
        from_seq=RunningAggregate(F.max, F.col(SEQ)),
    ).withColumns({column: F.col("_last._new"), "to_seq": F.col(SEQ)})
    last_changes = changes.groupBy(key).agg(
        F.count("*").alias("_turns"), F.max(F.struct(SEQ, OP, "_new")).alias("_turn")
    )
    open_versions = (
        table.join(last_changes, key, "left")
        .filter(f"_turn.{OP} IS DISTINCT FROM 'delete'")
        .withColumn(column, F.expr(f"IF(_turn IS NULL, `{column}`, _turn._new)"))
        .withColumns({"from_seq": F.col(f"_turn.{SEQ}"), "to_seq": F.lit(None)})
    )
    projection = [
        f"`{key}`",
        "coalesce(_turns, 0L) + 1 AS version",
        f"`{column}`",
        "from_seq",
        "to_seq",
    ]
    return union_all(
        [closed_versions.selectExpr(projection), open_versions.selectExpr(projection)]
    )
