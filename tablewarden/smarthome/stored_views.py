"""Materialized views: a covering index on device name and a view of user limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.functions.statements import is_op, deduplicate_feed
from tablewarden.operators import screening
from tablewarden.operators.materialized import (
    validate_source_file_schemas,
    build_unique_view,
    flag_unique_conflicts,
)
from tablewarden.operators.mutations import (
    WriteSequence,
    Statement,
    WriteResult,
    delete_matching,
)
from tablewarden.operators.relational import union_all
from tablewarden.operators.replay import StatementEffects, replay, with_existence_flag
from tablewarden.plans.staging import stage
from tablewarden.smarthome.model import ACCOUNT, DEFAULT_NAME, DEVICE, DEVICE_GUARDS
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.view_upkeep import LIMIT_VIEW, NAME_VIEW, VIEWS
from tablewarden.sources.datasets import Dataset, write_partitioned
from tablewarden.sources.feeds import filter_new_rows

# An incrementally refreshed view needs the account key, and does not validate limit values.
KEYED_LIMITS = ACCOUNT.only("account_id", *LIMIT_VIEW.names).alter(
    "users_count_limit", dtype="int"
)

# Default statements: normalize variants of the default name and delete devices with neither name nor owner.
CLEANUP_STATEMENTS = (
    Statement(
        "update",
        "lower(rtrim(device_name)) = 'device' AND device_name != 'Device'",
        {"device_name": "'Device'"},
    ),
    Statement("delete", "device_name IS NULL AND account_id IS NULL"),
)

_TABLES_BY_STATUS = {"stored": "account_limits", "conflict": "account_limit_conflicts"}


def refresh_limits(view: DataFrame, changes: DataFrame) -> WriteResult:
    """Apply account changes to the limits view, keyed by ``account_id``."""
    return replay(
        view, changes, "account_id", StatementEffects.standard(LIMIT_VIEW.names)
    )


def _materialize_name_view(run: Run) -> dict[str, Dataset]:
    return {NAME_VIEW: VIEWS[NAME_VIEW].lay_out(run.store, run.table("device"))}


def _materialize_limit_view(run: Run) -> dict[str, Dataset]:
    view_df = build_unique_view(run.table("account"), LIMIT_VIEW)
    return {LIMIT_VIEW.name: VIEWS[LIMIT_VIEW.name].lay_out(run.store, view_df)}


def _split_view_and_conflicts(run: Run, df: DataFrame) -> dict[str, Dataset]:
    flagged = flag_unique_conflicts(df, "email", "status")
    labelled = flagged.withColumn(
        "status", if_else(F.col("status"), "conflict", "stored")
    )
    partitions = write_partitioned(
        labelled, run.store.folder("account_limits"), "status", [*_TABLES_BY_STATUS]
    )
    return {table: partitions[status] for status, table in _TABLES_BY_STATUS.items()}


@job
def covering_name_lookup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    name: str = DEFAULT_NAME,
    rebuild: bool = True,
) -> DataFrame:
    """Materialize a projection of devices sorted by name, and look up ``name`` using only that view.

    If ``rebuild`` is false, an existing view serves the lookup without reading the device table.
    Later writes to the store's device table keep the view up to date.
    """
    run = Run(spark, data_dir, out_dir, "covering_name_lookup")
    if rebuild or NAME_VIEW not in run.store:
        run.commit(_materialize_name_view(run))
    return run.table(NAME_VIEW).filter(F.col("device_name") == name).drop("device_name")


@job
def account_limit_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize a view of each account's email and user limit, unique on email.

    Later writes to the store's account table keep it up to date. If a column is missing or has changed
    type in the table or any of its files, the rebuild fails and the previous version stays in place.
    """
    run = Run(spark, data_dir, out_dir, "account_limit_view")
    validate_source_file_schemas(run.table("account"), LIMIT_VIEW)
    run.commit(_materialize_limit_view(run))
    return run.table(LIMIT_VIEW.name)


@job
def account_limit_view_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the materialized view of emails and user limits from account changes.

    Rows with a null or duplicate email are quarantined in a conflicts table, and move back into
    the view once a later change resolves the conflict.
    """
    run = Run(spark, data_dir, out_dir, "account_limit_view_refresh", "account_change")
    if _TABLES_BY_STATUS["stored"] not in run.store:
        run.store.commit(
            _split_view_and_conflicts(run, KEYED_LIMITS.conform(run.table("account")))
        )
    if run.pending:
        existing = union_all(map(run.table, _TABLES_BY_STATUS.values()))
        changes, counters = filter_new_rows(
            run.input("account_change"), run.store, run.job
        )
        refreshed = stage(refresh_limits(existing, changes).rows)
        run.commit(_split_view_and_conflicts(run, refreshed), counters=counters)
    return union_all(
        run.table(table).withColumn("status", F.lit(status))
        for status, table in _TABLES_BY_STATUS.items()
    )


@job
def device_write_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    statements: Sequence[Statement] = CLEANUP_STATEMENTS,
) -> DataFrame:
    """Apply update and delete statements to the device table, writing only the changed rows.

    Each statement sees the results of earlier ones. An update is rejected entirely if it assigns the
    key, a parameter column or a string over the length limit. The table is scanned once per statement,
    but patched rather than rewritten. Only view partitions with changed rows are rewritten, in the
    same commit. Returns the name view's distinct rows with a ``device_count``, using only that view.
    """
    run = Run(spark, data_dir, out_dir, "device_write_where")
    if NAME_VIEW not in run.store:
        run.store.commit(_materialize_name_view(run))
    write_sequence = WriteSequence(run.table("device"), "device_id")
    for statement in statements:
        with run.refusals.attempt(str(statement)):
            write_sequence.add(
                statement.apply(
                    write_sequence.rows, DEVICE_GUARDS["halves_view"], DEVICE
                )
            )
    run.commit({"device": write_sequence.write}, as_patches=True)
    view_df = run.table(NAME_VIEW)
    return view_df.groupBy(view_df.columns).agg(F.count("*").alias("device_count"))


def _write_devices(run: Run) -> None:
    devices = run.table("device")
    if NAME_VIEW not in run.store:
        run.store.commit(_materialize_name_view(run))
    if LIMIT_VIEW.name not in run.store:
        run.store.commit(_materialize_limit_view(run))
    feed, counters = filter_new_rows(run.input("device_change"), run.store, run.job)
    result = replay(
        devices, feed, "device_id", StatementEffects.standard(["device_name"])
    )
    run.commit({"device": result}, counters=counters)


def _write_accounts(run: Run) -> None:
    accounts = run.table("account")
    effects = StatementEffects.standard(["users_count_limit"])
    feed, counters = filter_new_rows(run.input("account_change"), run.store, run.job)
    inserts = screening.reject_where(
        feed.filter(is_op("insert")), F.isnull("email"), "email_null"
    )
    inserts = screening.reject_duplicates(
        inserts, ["email"], "seq", accounts, redelivered=True
    )
    feed = stage(union_all([inserts, deduplicate_feed(feed.filter(~is_op("insert")))]))

    statements = screening.accepted(feed)
    flagged = with_existence_flag(
        statements.filter(~is_op("update")), accounts, "account_id", effects
    )
    deleted_accounts = stage(
        flagged.filter(is_op("delete") & F.col("present")).select("account_id")
    )
    writes = {
        "account": replay(accounts, statements, "account_id", effects),
        "device": delete_matching(run.table("device"), deleted_accounts, "account_id"),
    }
    run.commit(writes, counters=counters, screened=feed)


@job
def stored_views_follow_writes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the device feed, then the account feed, and count both views' rows before and after each.

    Each feed commits its tables together with the views, which are refreshed from before and after
    images. Only names and user limits are updated. A new account needs a non-null email not used by an
    existing account or earlier insert, and account deletes cascade to devices. Nothing else is validated.
    """
    runs = []
    steps = {"device_change": _write_devices, "account_change": _write_accounts}
    for feed, apply_feed in steps.items():
        runs.append(
            Run(spark, data_dir, out_dir, f"stored_views_follow_writes/{feed}", feed)
        )
        out_dir = runs[-1].store.root
        if runs[-1].pending:
            apply_feed(runs[-1])
    snapshot_readers = {
        "rows_at_start": runs[0].table_before,
        "rows_after_devices": runs[0].table_after,
        "rows_after_accounts": runs[1].table_after,
    }
    snapshots = union_all(
        read_snapshot(view).withColumns(
            {"view_name": F.lit(view), "reading": F.lit(snapshot_name)}
        )
        for snapshot_name, read_snapshot in snapshot_readers.items()
        for view in (LIMIT_VIEW.name, NAME_VIEW)
    )
    return snapshots.groupBy(
        if_else(F.col("view_name") == NAME_VIEW, NAME_VIEW, "account_limit").alias(
            "view_name"
        ),
        "email",
        F.col("users_count_limit").cast("int").alias("users_count_limit"),
        "device_name",
        F.col("device_type").cast("int").alias("device_type"),
        "powered_by",
    ).agg(
        *[F.count_if(F.col("reading") == name).alias(name) for name in snapshot_readers]
    )
