"""Replay all incoming writes against the full model, enforcing every constraint."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import compress
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, first_match, is_true
from tablewarden.functions.statements import assigns, is_op, deduplicate_feed
from tablewarden.operators import referential, screening
from tablewarden.operators.all_or_nothing import reject_whole_transactions
from tablewarden.operators.keys import KeyAssignment, assign_keys
from tablewarden.operators.mutations import CHANGE_TYPE
from tablewarden.operators.open_transactions import merge_pending_writes
from tablewarden.operators.referential import ReferentialAction
from tablewarden.operators.relational import (
    distinct_keys,
    get_latest_records,
    lookup,
    union_all,
    with_match_flag,
)
from tablewarden.operators.replay import StatementEffects, replay, with_existence_flag
from tablewarden.operators.spec import TableSpec
from tablewarden.plans.skew import fits_broadcast
from tablewarden.plans.staging import (
    compact_files,
    run_concurrently,
    stage,
    stage_with_count,
    staging_scope,
)
from tablewarden.smarthome import model
from tablewarden.smarthome.account_writes import LIMITS
from tablewarden.smarthome.device_writes import AUDIT_TABLE, WRITABLE_COLUMNS
from tablewarden.smarthome.inputs import input_path
from tablewarden.smarthome.loads import assign_line_keys, screen_batches
from tablewarden.smarthome.model import ACCOUNT, ACCOUNT_DEVICES, BUSINESS_DAY, DEVICE
from tablewarden.smarthome.onboarding import get_known_senders
from tablewarden.smarthome.quotas import admit_requests
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.view_upkeep import patch_if_large, to_patch
from tablewarden.sources import files
from tablewarden.sources.feeds import filter_new_rows
from tablewarden.sources.store import Append, Patch, TableWrite

# A statement must pass the guards on the key, the owner's email and the parameters.
_DEVICE_GUARDS = (
    *model.DEVICE_GUARDS["halves_view"],
    *model.DEVICE_GUARDS["joined_view"],
)


def _format_outcomes(
    df: DataFrame, position_col: str, op_expr: str, key_col: str
) -> DataFrame:
    return screening.finalize_status(df, "applied").selectExpr(
        f"{position_col} AS position",
        f"{op_expr} AS op",
        f"{key_col} AS target_id",
        "status",
        "reason",
    )


def _cascade_and_audit_deletes(
    run: Run, deleted: Mapping[str, DataFrame]
) -> dict[str, TableWrite]:
    """Return the writes that audit deleted devices and cascade deletes to dependent tables.

    A table is omitted if its parents have no deletes. A large table is also omitted if its key
    columns show that none of its own rows are deleted.
    """

    def stage_deleted_keys(name: str) -> tuple[DataFrame, int]:
        return stage_with_count(distinct_keys(deleted[name], model.TABLES[name].key))

    def should_rewrite(name: str) -> bool:
        return fits_broadcast(other_tables[name]) or not writes[name].deleted.isEmpty()

    other_tables = {
        name: df for name, df in run.model_tables().items() if name not in deleted
    }
    staged_keys = zip(deleted, run_concurrently(run.spark, stage_deleted_keys, deleted))
    deleted_keys = {name: keys for name, (keys, count) in staged_keys if count}
    writes = referential.cascade_deletes(
        other_tables, model.RELATIONSHIPS, deleted_keys
    )
    to_rewrite = compress(writes, run_concurrently(run.spark, should_rewrite, writes))
    audit = Append(model.build_deletion_audit(deleted["device"]))
    return {AUDIT_TABLE: audit, **{name: writes[name].rows for name in to_rewrite}}


def _assign_missing_keys(run: Run, feed: DataFrame, spec: TableSpec) -> KeyAssignment:
    """Generate keys for inserts that lack one, above every id in the feed or a child table."""
    children = [
        run.table(fk.child) for fk in model.RELATIONSHIPS if fk.parent == spec.name
    ]
    needs_key = is_op("insert") & F.isnull(spec.key)
    max_key = run.last_key(spec, feed, *children)
    if feed.filter(needs_key).isEmpty():
        return KeyAssignment(feed, max_key)
    keyed, last_key = assign_keys(feed.filter(needs_key), spec.key, "seq", max_key)
    return KeyAssignment(union_all([feed.filter(~needs_key), keyed]), last_key)


def _resolve_statements(
    statements: DataFrame, table: DataFrame, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Enforce unique constraints, then skip updates and deletes that match no row when they run.

    ``order_by`` starts with the transaction column. A key can be deleted and reinserted, so
    ``life`` identifies the row instance that a statement targets: the key plus the seq of its
    insert, which is null for a stored row.
    """
    unique_cols = [column for (column,) in spec.keys]
    statements = stage(
        reject_whole_transactions(statements, order_by[0], unique_cols, table)
    )
    accepted = screening.is_accepted()
    effects = StatementEffects(
        creates=accepted & is_op("insert"), removes=accepted & is_op("delete")
    )
    flagged = with_existence_flag(
        statements, table, spec.key, effects, order=order_by, since="born"
    )
    target_missing = ~F.col("present") & ~is_op("insert")
    resolved = screening.reject_where(
        flagged, target_missing, "skipped", "unknown_target"
    )
    lifecycle_id = _lifecycle_id(
        spec, if_else(is_op("insert"), F.col("seq"), F.col("born"))
    )
    return stage(resolved.withColumn("life", lifecycle_id).drop("present", "born"))


def _lifecycle_id(spec: TableSpec, insert_seq: Column) -> Column:
    return F.struct(spec.key, insert_seq.cast("long").alias("born"))


def _with_creator(run: Run, df: DataFrame) -> DataFrame:
    """Set each row's creator and last login date from its sender. ``seq`` must be unique."""
    if not files.exists(run.spark, input_path(run.data_dir, "write_sender")):
        return df
    senders = get_known_senders(run, among=df).select("sender.*")
    return df.drop("creator_id", "last_login_date").join(senders, "seq", "left")


def _apply_account_statements(
    run: Run, statements: DataFrame
) -> tuple[DataFrame, dict[str, TableWrite]]:
    """Return the outcomes of account statements, and the account write if any row changed."""
    accounts = run.table("account")
    resolved = _resolve_statements(statements, accounts, ACCOUNT, ["seq"]).drop("life")
    applied = screening.accepted(resolved)
    inserts = stage(_with_creator(run, applied.filter(is_op("insert"))))
    applied = union_all([inserts, applied.filter(~is_op("insert"))])
    write = replay(
        accounts, applied, ACCOUNT.key, StatementEffects.standard(LIMITS.names)
    )
    patch = to_patch(write, ACCOUNT.key)
    changed_rows, count = stage_with_count(ACCOUNT.conform(patch.rows, CHANGE_TYPE))
    writes = (
        {"account": patch_if_large(accounts, replace(patch, rows=changed_rows))}
        if count
        else {}
    )
    return resolved, writes


def _cascade_account_deletes(run: Run, closed: DataFrame) -> dict[str, TableWrite]:
    """Return the dependent table writes for deletes of stored accounts, one delete per account."""
    devices = run.table("device")
    action = F.col("fk_action")
    deletes = closed.select("account_id", "seq", action)
    affected, count = stage_with_count(lookup(devices, deletes, "account_id", "inner"))
    is_cascade = action == ReferentialAction.CASCADE.value
    tables = _cascade_and_audit_deletes(
        run, {"account": closed, "device": affected.filter(is_cascade)}
    )
    if count:
        new_owner = F.when(
            action == ReferentialAction.SET_DEFAULT.value, model.DEFAULT_OWNER
        ).cast("long")
        patch = Patch(
            DEVICE.key, affected.withColumn("account_id", new_owner), removed=is_cascade
        )
        tables["device"] = patch_if_large(devices, patch)
    return tables


def _write_accounts(run: Run) -> None:
    accounts = run.table("account")
    devices = run.table("device")
    feed, counters = filter_new_rows(run.input("account_change"), run.store, run.job)
    feed, last_key = _assign_missing_keys(run, stage(deduplicate_feed(feed)), ACCOUNT)
    inserts = screening.reject_invalid(
        feed.filter(is_op("insert")), model.ROUTED_ACCOUNT
    )
    updates = screening.reject_protected_updates(
        feed.filter(is_op("update")), model.ACCOUNT_GUARDS
    )
    updates = screening.reject_invalid(updates, LIMITS, assigns)

    # Only stored accounts have devices. An unmatched delete may still match an inserted account.
    _, deletes = referential.run_deletes(
        accounts, devices, model.DEVICE_OWNER, feed.filter(is_op("delete")), "fk_action"
    )
    deletes = stage(deletes)
    may_match_insert = is_true(
        F.col("reason").isin("unknown_target", "already_deleted")
        & F.col("fk_action").isin([action.value for action in ReferentialAction])
        & (F.col("account_id") != model.DEFAULT_OWNER)
    )
    reset_cols = {
        name: F.when(~may_match_insert, F.col(name)) for name in ("status", "reason")
    }
    statements = union_all([inserts, updates, deletes.withColumns(reset_cols)])

    apply_task = partial(_apply_account_statements, run, statements)
    cascade_task = partial(_cascade_account_deletes, run, screening.accepted(deletes))
    (resolved, writes), cascade_writes = run_concurrently(
        run.spark, call, [apply_task, cascade_task]
    )
    report = _format_outcomes(resolved, "seq", "op", "account_id")
    run.commit(
        writes | cascade_writes,
        {"account": last_key},
        counters,
        screened=resolved,
        report=report,
    )


def _screen_writes(
    writes: DataFrame, txn_ends: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return deduplicated writes with their ``end_seq``, rejecting uncommitted ones."""
    has_account_id = F.isnotnull("account_id")
    flagged = with_match_flag(
        writes.filter(has_account_id), accounts, "account_id", "owned", unique=True
    )
    without_owner = writes.filter(~has_account_id).withColumn("owned", F.lit(False))
    writes = lookup(
        union_all([flagged, without_owner]), txn_ends, "txn_id", like=writes
    )
    uncommitted_reasons = {
        "open": F.isnull("end_seq"),
        "after_end": F.expr("seq > end_seq"),
        "rolled_back": ~F.col("committed"),
    }
    writes = screening.reject_with_reason(
        writes, "not_committed", first_match(uncommitted_reasons)
    )
    return stage(deduplicate_feed(writes.drop("committed")))


def _check_writes(writes: DataFrame) -> DataFrame:
    def writes_column(name: str) -> Column:
        return is_op("insert") | assigns(name)

    writes = screening.reject_protected_updates(writes, _DEVICE_GUARDS)
    writes = screening.reject_invalid(writes, DEVICE, writes_column)
    is_orphan = (
        writes_column("account_id") & F.isnotnull("account_id") & ~F.col("owned")
    )
    return screening.reject_where(writes, is_orphan, "missing_parent")


def _run_transactions(run: Run) -> None:
    devices = run.table("device")
    order_by = ["end_seq", "seq"]
    incoming, txn_ends, pending, counters = merge_pending_writes(
        run.input("device_change"), run.store, run.job
    )
    writes = _screen_writes(incoming, txn_ends, run.table("account"))
    committed, last_key = _assign_missing_keys(run, screening.accepted(writes), DEVICE)
    resolved = _resolve_statements(_check_writes(committed), devices, DEVICE, order_by)

    applied = screening.accepted(resolved)
    target_keys = distinct_keys(applied, "device_id")
    affected = devices.join(target_keys, "device_id").withColumn(
        "life", _lifecycle_id(DEVICE, F.lit(None))
    )
    inserts = model.number_default_names(applied.filter(is_op("insert")))
    upserts = inserts.unionByName(applied.filter(is_op("update")))
    upserted = replay(
        affected, upserts, "life", StatementEffects.standard(WRITABLE_COLUMNS), order_by
    ).rows
    deletes = applied.filter(is_op("delete")).select("life", "seq")
    final_states, count = stage_with_count(
        DEVICE.conform(upserted.join(deletes, "life", "left"), "seq")
    )

    tables = _cascade_and_audit_deletes(
        run, {"device": final_states.filter("seq IS NOT NULL")}
    )
    if count:
        latest = get_latest_records(
            final_states.withColumn("stands", F.isnull("seq")), DEVICE.key, "stands"
        )
        tables["device"] = patch_if_large(
            devices, Patch(DEVICE.key, latest, ~F.col("stands"))
        )
    outcomes = union_all([resolved, screening.rejected(writes)]).drop("life", "owned")
    report = _format_outcomes(outcomes, "seq", "op", "device_id")
    run.commit(
        tables | pending,
        {"device": last_key},
        counters,
        screened=outcomes,
        report=report,
    )


def _import_devices(run: Run) -> None:
    stored = run.table("account"), run.table("device")
    lines = screen_batches(
        run.input("device_import"), *stored, DEVICE.without("device_id")
    )
    lines, last_key = assign_line_keys(
        lines, run.last_key(DEVICE), ("batch_id", "line_id")
    )
    new_devices = model.number_default_names(DEVICE.conform(screening.accepted(lines)))
    report = _format_outcomes(lines, "line_id", "'insert'", "device_id")
    run.commit(
        {"device": Append(new_devices)},
        {"device": last_key},
        screened=lines,
        report=report,
    )


def _admit_requests(run: Run, today: date) -> None:
    requests, counters = filter_new_rows(
        run.input("device_request"), run.store, run.job
    )
    stored = run.table("account"), run.table("device")
    last_keys = run.last_keys(ACCOUNT, DEVICE)
    result = admit_requests(
        ACCOUNT_DEVICES, *stored, requests, last_keys, today, narrow=True
    )
    new_devices = model.number_default_names(result.children)
    report = _format_outcomes(result.verdicts, "seq", "'insert'", "device_id")
    first_seqs = result.accepted.groupBy("account_id").agg(F.min("seq").alias("seq"))
    new_accounts = ACCOUNT.conform(
        _with_creator(run, stage(result.parents.join(first_seqs, "account_id")))
    )
    tables = {"account": Append(new_accounts), "device": Append(new_devices)}
    run.commit(
        tables, result.last_keys, counters, screened=result.verdicts, report=report
    )


@job
def full_write_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Apply all four feeds to the full model, and return the outcome of every write.

    The feeds run sequentially, each in its own order and in one commit, so a restart resumes at
    the first uncommitted feed. Large account and device tables are only patched, and a large
    table that a feed doesn't change is not rewritten.

    1. Account statements in seq order, enforcing column constraints, unique id and email,
       protected columns, and each delete's own referential action. Existing orphans are not
       treated as children.
    2. Device transactions in commit order. A whole transaction is rejected if any write violates
       a guard or column constraint, references an unknown owner, or uses an id or chip that is
       taken at that point. An open transaction is buffered, and reported again with the delivery
       that ends it.
    3. Import batches, each applied atomically, with defaults and consecutive keys.
    4. Requests subject to the device limits, creating accounts for unknown emails.

    An id, email or chip can be reused after a delete, and an insert without an id gets a generated
    one. New devices with the default name have their key added to it. Deleted devices are audited,
    and account and device deletes cascade to dependent rows. A new account gets its creator and
    login date from ``write_sender``, if that lists a known user for the write that creates it.

    A write is identified by ``feed`` and ``position``, its seq or line id. Any ``status`` other
    than ``applied`` comes with a ``reason``. ``target_id`` is its supplied or generated key.
    """
    # Process parents before children, and supplied keys before generated ones.
    phases = (
        ("account_writes", "account_change", _write_accounts),
        ("transactions", "device_change", _run_transactions),
        ("imports", "device_import", _import_devices),
        ("requests", "device_request", partial(_admit_requests, today=today)),
    )
    reports = []
    for phase, feed, apply_feed in phases:
        run = Run(spark, data_dir, out_dir, f"full_write_replay/{phase}", feed)
        out_dir = run.store.root
        if run.pending:
            with staging_scope(spark), compact_files(spark):
                apply_feed(run)
        reports.append(run.report().select(F.lit(feed).alias("feed"), "*"))
    return union_all(reports)
