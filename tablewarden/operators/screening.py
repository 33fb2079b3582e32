"""Row-level validation that rejects individual rows without failing the batch.

Every step keeps all rows and sets two columns on those it rejects: ``status`` is the failure
category and ``reason`` is the violated rule. Later steps check only rows that are still accepted,
so step order determines which failure is reported for a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, is_true
from tablewarden.operators.constraints import first_violated_rule, unique_rule_name
from tablewarden.operators.relational import Keys, as_list, union_all, with_match_flag
from tablewarden.operators.rules import get_guard_violation
from tablewarden.operators.spec import ForeignKey, UpdateGuard, TableSpec
from tablewarden.plans.skew import prefilter_by_keys

STATUS = "status"
REASON = "reason"


def is_accepted() -> Column:
    """Return a condition that is true for rows that have not been rejected."""
    return F.isnull(REASON)


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows that passed every step."""
    return with_status_columns(df).filter(is_accepted())


def rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows with their status and reason."""
    return with_status_columns(df).filter(F.isnotnull(REASON))


def with_status_columns(df: DataFrame) -> DataFrame:
    """Add null ``status`` and ``reason`` columns unless they already exist."""
    existing_columns = {STATUS, REASON}.intersection(df.columns)
    if len(existing_columns) == 1:
        raise ValueError(
            f"Screening needs the name {existing_columns.pop()}; rename that column first."
        )
    if existing_columns:
        return df
    return df.selectExpr("*", f"string(NULL) AS {STATUS}", f"string(NULL) AS {REASON}")


def finalize_status(df: DataFrame, status: str) -> DataFrame:
    """Set the final ``status`` on accepted rows."""
    return with_status_columns(df).withColumn(STATUS, F.coalesce(STATUS, F.lit(status)))


def reject_with_reason(df: DataFrame, status: str, reason: Column) -> DataFrame:
    """Reject rows where ``reason`` is not null."""
    is_newly_rejected = is_accepted() & reason.isNotNull()
    return with_status_columns(df).withColumns(
        {
            STATUS: if_else(is_newly_rejected, status, F.col(STATUS)),
            REASON: F.coalesce(REASON, reason),
        }
    )


def reject_where(
    df: DataFrame, condition: Column, status: str, reason: str | None = None
) -> DataFrame:
    """Reject rows that match ``condition``."""
    return reject_with_reason(df, status, F.when(condition, reason or status))


def reject_invalid(
    df: DataFrame, spec: TableSpec, is_written: Callable[[str], Column] | None = None
) -> DataFrame:
    """Reject rows that violate a column constraint, with status ``invalid``."""
    return reject_with_reason(df, "invalid", first_violated_rule(spec, is_written))


def reject_protected_updates(
    statements: DataFrame, guards: Sequence[UpdateGuard]
) -> DataFrame:
    """Reject update statements that assign a protected column, with status ``refused``."""
    return reject_with_reason(statements, "refused", get_guard_violation(guards))


def reject_check_option_violations(df: DataFrame, view_filter: Column) -> DataFrame:
    """Enforce a view's ``WITH CHECK OPTION`` by rejecting rows that do not satisfy its filter."""
    return reject_where(df, ~is_true(view_filter), "filtered_out")


def reject_orphans(df: DataFrame, parents: DataFrame, fk: ForeignKey) -> DataFrame:
    """Reject orphan rows with status ``missing_parent``. Nulls pass unless ``fk`` is required."""
    flagged = with_match_flag(
        df, fk.parent_keys(parents), fk.column, "_linked", unique=True
    )
    is_orphan = (
        ~F.col("_linked") if fk.required else ~F.col("_linked") & F.isnotnull(fk.column)
    )
    return reject_where(flagged, is_orphan, "missing_parent").drop("_linked")


def reject_duplicates(
    df: DataFrame,
    keys: Sequence[Keys],
    order: str,
    existing: DataFrame | None = None,
    redelivered: bool = False,
) -> DataFrame:
    """Reject rows that share a key with ``existing`` or an earlier row, with status ``duplicate``.

    Every row accepted so far reserves all its keys, even if it is then rejected for one of them.
    The first occurrence of each key is found by aggregation and joined back on the unique
    ``order`` column, so duplicates of a key never concentrate in one task. With ``redelivered``,
    rows with equal ``order`` are copies of one row: it is returned once, and its copies do not
    cause it to be rejected.
    """
    candidates = accepted(df)
    if redelivered:
        df = df.dropDuplicates([order])
    for key in map(as_list, keys):
        occurrences = candidates.select(*key, order)
        if existing is not None:
            occurrences = union_all(
                [occurrences, prefilter_by_keys(existing.select(key), candidates, key)]
            )
        min_order_if_new = F.expr(
            f"IF(every(`{order}` IS NOT NULL), min(`{order}`), NULL) AS _first"
        )
        earliest = (
            occurrences.groupBy(key).agg(min_order_if_new).select("_first").dropna()
        )
        joined = df.join(earliest, F.expr(f"`{order}` = _first"), "left")
        joined = reject_where(
            joined, F.isnull("_first"), "duplicate", unique_rule_name(key)
        )
        df = joined.drop("_first")
    return df
