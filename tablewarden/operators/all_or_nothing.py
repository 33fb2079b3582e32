"""Atomic multi-row statements, evaluated in order and accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.statements import SEQ, is_op
from tablewarden.operators import screening
from tablewarden.operators.claims import find_rejected_claimants
from tablewarden.operators.constraints import unique_rule_name
from tablewarden.operators.relational import (
    lookup,
    anti_join,
    union_all,
    with_match_flag,
)
from tablewarden.plans.ordered import MIN_LONG_SQL
from tablewarden.plans.staging import stage


def reject_whole_statements(
    rows: DataFrame,
    statement_column: str,
    unique_columns: Sequence[str],
    existing: DataFrame,
) -> DataFrame:
    """Propagate rejections from screened rows to their statements and enforce unique constraints.

    Statements run in ascending order of the integer ``statement_column``. A statement is rejected
    if any of its rows is, or if a value in ``unique_columns`` is duplicated within it, is already
    in ``existing``, or belongs to an earlier accepted statement. Its otherwise valid rows get the
    status ``refused``. Nulls never conflict. ``rows`` is read several times, so stage it if it is
    expensive to compute.
    """
    input_rows = rows
    for column in unique_columns:
        join_keys = [statement_column, column]
        value_counts = with_match_flag(
            input_rows.groupBy(join_keys).count(),
            existing,
            column,
            "taken",
            like=input_rows,
        )
        conflicts = value_counts.filter("taken OR count > 1")
        flagged = with_match_flag(
            rows, conflicts, join_keys, "_clash", unique=True, like=input_rows
        )
        flagged = screening.reject_where(
            flagged, F.col("_clash"), "duplicate", unique_rule_name(column)
        )
        rows = flagged.drop("_clash")
    rows = stage(screening.with_status_columns(rows))

    invalid_ids = screening.rejected(rows).select(statement_column).distinct()
    valid_rows = anti_join(rows, invalid_ids, statement_column, unique=True)
    claims = valid_rows.select(
        F.col(statement_column).alias("claimant"),
        _explode_unique_values(unique_columns),
    ).dropna()
    return _apply_rejections(
        rows, invalid_ids, find_rejected_claimants(claims), "taken_by_earlier_statement"
    )


def reject_whole_transactions(
    feed: DataFrame,
    transaction_column: str,
    unique_columns: Sequence[str],
    existing: DataFrame,
) -> DataFrame:
    """Like ``reject_whole_statements``, but for a statement feed in which deletes release values.

    The first of ``unique_columns`` is the key that identifies the row to delete. Transactions run
    in ascending order of ``transaction_column``, and their statements in ``seq`` order. A
    transaction is rejected if any of its statements is rejected or inserts a unique value that is
    in use at that point.
    """
    key = unique_columns[0]
    feed = screening.with_status_columns(feed)
    invalid_ids = screening.rejected(feed).select(transaction_column).distinct()
    valid_rows = anti_join(
        feed.filter(is_op("insert", "delete")),
        invalid_ids,
        transaction_column,
        unique=True,
    )
    claim_exprs = [
        f"`{transaction_column}` AS claimant",
        f"{SEQ} AS step",
        f"`{key}` AS holder",
    ]
    valid_rows = stage(valid_rows.selectExpr(*claim_exprs, "op", *unique_columns))

    insert_claims = valid_rows.filter(is_op("insert")).select(
        "claimant", "step", "holder", _explode_unique_values(unique_columns)
    )
    existing_claims = existing.select(
        F.col(key).alias("holder"), _explode_unique_values(unique_columns)
    )
    existing_claims = existing_claims.join(
        insert_claims.select("item").distinct(), "item"
    ).groupBy("item")
    existing_claims = existing_claims.agg(
        F.expr(f"{MIN_LONG_SQL} AS claimant"), F.min("holder").alias("holder")
    )
    claims = stage(
        union_all(
            [insert_claims.dropna(), existing_claims.withColumn("step", F.lit(0))]
        )
    )
    releases = valid_rows.filter(is_op("delete")).select("claimant", "step", "holder")
    return _apply_rejections(
        feed,
        invalid_ids,
        find_rejected_claimants(claims, releases),
        "unique_value_taken",
    )


def _explode_unique_values(unique_columns: Sequence[str]) -> Column:
    values = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string"))
        for name in unique_columns
    ]
    return F.explode(F.array(*values)).alias("item")


def _apply_rejections(
    rows: DataFrame,
    invalid_ids: DataFrame,
    conflicting_ids: DataFrame,
    conflict_reason: str,
) -> DataFrame:
    (id_column,) = invalid_ids.columns
    rejections = union_all(
        [
            invalid_ids.withColumn("_refusal", F.lit("fault_in_statement")),
            conflicting_ids.toDF(id_column).withColumn(
                "_refusal", F.lit(conflict_reason)
            ),
        ]
    )
    result = screening.reject_with_reason(
        lookup(rows, rejections, id_column), "refused", F.col("_refusal")
    )
    return result.drop("_refusal")
