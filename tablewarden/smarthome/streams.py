"""Streaming jobs that apply the write rules to each micro-batch.

Each job processes all available files in an ``inbox`` folder, resuming from a checkpoint, and can be
rerun when new files arrive. Without an inbox, it backfills from the stored feed in several batches.

Micro-batches use the same operators as the batch jobs, so key skew is handled in the same way.
State needed by later batches is persisted in store tables and committed together with the
batch output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.functions.dates import utc_date
from tablewarden.functions.statements import (
    assigns,
    get_first_deletes,
    is_op,
    deduplicate_feed,
)
from tablewarden.operators import materialized, screening
from tablewarden.operators.fragments import FRAGMENT
from tablewarden.operators.mutations import WriteResult
from tablewarden.operators.open_transactions import merge_pending_writes
from tablewarden.operators.quota import HELD, LIMIT, reject_over_quota
from tablewarden.operators.relational import distinct_keys, lookup
from tablewarden.operators.replay import StatementEffects, replay
from tablewarden.operators.rules import get_guard_violation
from tablewarden.operators.spec import ForeignKey
from tablewarden.operators.transactions import COMMIT_ORDER, COMMIT_SEQ
from tablewarden.plans.staging import stage
from tablewarden.smarthome import model
from tablewarden.smarthome.inputs import FEED_ORDER, SCHEMAS
from tablewarden.smarthome.loads import PLAIN_DEVICE, assign_line_keys, screen_lines
from tablewarden.smarthome.model import ACCOUNT, ACCOUNT_FRAGMENTS, BUSINESS_DAY, DEVICE
from tablewarden.smarthome.quotas import get_device_usage
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run, key_counter_name
from tablewarden.smarthome.stored_views import KEYED_LIMITS, refresh_limits
from tablewarden.smarthome.view_upkeep import to_patch, with_view_updates
from tablewarden.sources.datasets import write_partitioned
from tablewarden.sources.feeds import compute_content_id, filter_new_rows
from tablewarden.sources.literals import create_empty_df
from tablewarden.sources.store import Append, Patch
from tablewarden.streaming.inbox import deliver
from tablewarden.streaming.repeats import deduplicate_batch
from tablewarden.streaming.runner import (
    BatchEffect,
    run_available_now,
    read_inbox,
    stream_folder,
)

REQUEST_SENDER = ForeignKey(
    "device_request", "email", "account", "email", required=True
)


def _process_stream(
    run: Run,
    feed: str,
    inbox: str | None,
    batch_handler: Callable[[DataFrame], BatchEffect],
    output_table: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    row_id: str | None = None,
) -> DataFrame:
    """Stream a feed through ``transform``, commit each ``batch_handler`` result, and read ``output_table``.

    If ``row_id`` is set, each batch is deduplicated on it with ``deduplicate_batch`` before being handled.
    """
    spark, store = run.spark, run.store

    def process_batch(batch: DataFrame) -> BatchEffect:
        batch, dedup_state = (
            deduplicate_batch(batch, row_id, store, run.job) if row_id else (batch, {})
        )
        effect = batch_handler(batch)
        return BatchEffect(
            with_view_updates(store, effect.tables, as_patches=True) | dedup_state,
            effect.counters,
        )

    if inbox is None:
        stored_feeds = run.inputs(feed)
        stream_name = f"{run.job}/backfill-{compute_content_id(stored_feeds[feed])}"
        deliveries = deliver(
            stored_feeds, FEED_ORDER[feed], stream_folder(store, stream_name)
        )
    else:
        stream_name = f"{run.job}/inbox"
        deliveries = [{feed: inbox}]
    for folders in deliveries:
        stream_df = read_inbox(spark, folders[feed], SCHEMAS[feed], whole=inbox is None)
        run_available_now(transform(stream_df), store, stream_name, process_batch)
    if output_table not in store:
        # A stream with no input files runs no batches, so process an empty one to create its tables.
        effect = process_batch(transform(create_empty_df(spark, SCHEMAS[feed])))
        store.commit(effect.tables, effect.counters)
    return store.read(output_table)


def _select_senders(requests: DataFrame) -> DataFrame:
    return requests.select("seq", "email")


@job
def stream_request_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Route each incoming request exactly once to its fragment's folder, or to ``rejects``.

    Requests may arrive out of order. The rejection reasons are ``unrouted`` and ``missing_parent``.
    """
    run = Run(spark, data_dir, out_dir, "stream_request_routing")
    tables = {name: f"requests/{name}" for name in (*model.EMAIL_SUFFIXES, "rejects")}

    def route_requests(batch: DataFrame) -> BatchEffect:
        routed = ACCOUNT_FRAGMENTS.route(batch)
        emails = distinct_keys(run.table("account"), "email")
        routed = screening.reject_orphans(routed, emails, REQUEST_SENDER)
        target = if_else(screening.is_accepted(), F.col(FRAGMENT), "rejects")
        routed = routed.withColumn(FRAGMENT, target).drop(screening.STATUS)
        partitions = write_partitioned(
            routed, run.store.folder("requests"), FRAGMENT, [*tables]
        )
        return BatchEffect(
            {table: Append(partitions[name]) for name, table in tables.items()}
        )

    _process_stream(
        run, "device_request", inbox, route_requests, tables["rejects"], row_id="seq"
    )
    routed = ACCOUNT_FRAGMENTS.union(
        {name: run.table(table) for name, table in tables.items()}
    )
    return routed.select("seq", "email", "chip_id", FRAGMENT, screening.REASON)


@job
def stream_daily_request_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Count deduplicated requests by UTC send date and fragment, including late arrivals.

    No watermark is used, since it would drop late rows. The full counts table, which has only a few
    rows per day, is published after every batch.
    """
    run = Run(spark, data_dir, out_dir, "stream_daily_request_counts")

    def derive_group_keys(requests: DataFrame) -> DataFrame:
        sent_date = utc_date(F.col("sent_at")).alias("sent_date")
        fragment = ACCOUNT_FRAGMENTS.label("unrouted").alias(FRAGMENT)
        return requests.select("seq", sent_date, fragment)

    def update_counts(batch: DataFrame) -> BatchEffect:
        counts = batch.selectExpr("sent_date", FRAGMENT, "1L AS request_count")
        if "daily_requests" in run.store:
            counts = counts.unionByName(run.table("daily_requests"))
        total = F.sum("request_count").alias("request_count")
        return BatchEffect(
            {"daily_requests": counts.groupBy("sent_date", FRAGMENT).agg(total)}
        )

    return _process_stream(
        run,
        "device_request",
        inbox,
        update_counts,
        "daily_requests",
        derive_group_keys,
        row_id="seq",
    )


@job
def stream_quota_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Enforce device quotas on incoming requests, tracking usage across batches.

    Batches must arrive in ``seq`` order. Counts and limits are initialized from the tables on
    the stream's first run.
    """
    run = Run(spark, data_dir, out_dir, "stream_quota_admission")
    if "quota_usage" not in run.store:
        run.store.commit(
            {"quota_usage": get_device_usage(run.table("account"), run.table("device"))}
        )

    def enforce_quota(batch: DataFrame) -> BatchEffect:
        increment = filter_new_rows(batch, run.store, run.job)
        requests = stage(increment.rows.distinct())
        requests = screening.reject_where(
            requests, F.isnull("email"), "invalid", "email_null"
        )
        usage = run.store.read("quota_usage", for_batch=requests)
        screened = reject_over_quota(
            requests, usage, "email", "seq", model.DEFAULT_LIMIT
        )
        decisions_dataset = run.store.write(
            "quota_decisions", screening.finalize_status(screened, "admitted")
        )
        admitted_by_email = screening.accepted(decisions_dataset.read(spark)).groupBy(
            "email"
        )
        updated_usage = admitted_by_email.agg(
            F.max(HELD).alias(HELD), F.max(LIMIT).alias(LIMIT)
        )
        tables = {
            "quota_decisions": Append(decisions_dataset),
            "quota_usage": Patch("email", updated_usage),
        }
        return BatchEffect(tables, increment.counters)

    decisions = _process_stream(
        run, "device_request", inbox, enforce_quota, "quota_decisions", _select_senders
    )
    devices_after = F.when(F.isnotnull("email"), F.col(HELD)).alias("devices_after")
    return decisions.select("seq", "email", "status", devices_after)


@job
def stream_limit_view_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally refresh a materialized view of emails and user limits from account changes.

    Batches must arrive in ``seq`` order. Each batch writes only the changed rows.
    """
    run = Run(spark, data_dir, out_dir, "stream_limit_view_refresh")
    view_name = "live_account_limits"
    if view_name not in run.store:
        run.store.commit({view_name: KEYED_LIMITS.conform(run.table("account"))})

    def refresh_view(batch: DataFrame) -> BatchEffect:
        changes, counters = filter_new_rows(batch, run.store, run.job)
        result = refresh_limits(run.store.read(view_name, for_batch=changes), changes)
        return BatchEffect({view_name: to_patch(result, "account_id")}, counters)

    return _process_stream(run, "account_change", inbox, refresh_view, view_name)


@job
def stream_account_creation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Create an account on the first request from each unknown email, and return the new accounts."""
    run = Run(spark, data_dir, out_dir, "stream_account_creation")

    def create_accounts(batch: DataFrame) -> BatchEffect:
        valid_requests = screening.accepted(
            screening.reject_invalid(batch, ACCOUNT.only("email"))
        )
        new_accounts, last_key = model.ACCOUNT_DEVICES.create_parents(
            run.table("account"), valid_requests, "seq", run.last_key(ACCOUNT), today
        )
        account_append = Append(run.store.write("account", new_accounts))
        counters = {key_counter_name("account"): last_key}
        return BatchEffect(
            {"account": account_append, "created_accounts": account_append}, counters
        )

    created_accounts = _process_stream(
        run,
        "device_request",
        inbox,
        create_accounts,
        "created_accounts",
        _select_senders,
    )
    return created_accounts.select(
        "email", "users_count_limit", "devices_limit", "create_date", "account_id"
    )


@job
def stream_device_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Append import lines that pass the insert rules to the device table, and return the loaded lines.

    Chip IDs stay unique and keys stay consecutive across batches, which must arrive in line order.
    """
    run = Run(spark, data_dir, out_dir, "stream_device_load")

    def load_devices(batch: DataFrame) -> BatchEffect:
        lines, last_key = assign_line_keys(
            screen_lines(batch, run.table("device")), run.last_key(DEVICE)
        )
        new_devices = model.number_default_names(screening.accepted(lines))
        tables = {
            "device": Append(DEVICE.conform(new_devices)),
            "loaded_lines": Append(PLAIN_DEVICE.conform(new_devices, "line_id")),
            f"rejects/{run.job}": Append(screening.rejected(lines)),
        }
        return BatchEffect(tables, {key_counter_name("device"): last_key})

    loaded_lines = _process_stream(
        run, "device_import", inbox, load_devices, "loaded_lines"
    )
    return loaded_lines.select("line_id", *PLAIN_DEVICE.names)


@job
def stream_delete_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Apply account deletes, cascade them to devices, and return the audit log of deleted devices."""
    run = Run(spark, data_dir, out_dir, "stream_delete_cascade")

    def cascade_deletes(batch: DataFrame) -> BatchEffect:
        accounts = run.table("account").select("account_id", "email")
        deleted_accounts = stage(
            accounts.join(get_first_deletes(batch, "account_id"), "account_id")
        )
        devices = run.table("device").select(
            "device_id", "chip_id", "device_name", "account_id"
        )
        audit = run.store.write(
            "cascade_audit", lookup(devices, deleted_accounts, "account_id", "inner")
        )
        return BatchEffect(
            {
                "account": Patch(
                    "account_id", deleted_accounts.select("account_id"), removed=True
                ),
                "device": Patch(
                    "device_id", audit.read(spark).select("device_id"), removed=True
                ),
                "cascade_audit": Append(audit),
            }
        )

    return _process_stream(
        run, "account_change", inbox, cascade_deletes, "cascade_audit"
    )


@job
def stream_type_count_view(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally maintain the count of named devices per type from incoming device statements.

    Batches must arrive in ``seq`` order. Counts are adjusted from each batch's before and after
    images, without re-aggregating the device table.
    """
    run = Run(spark, data_dir, out_dir, "stream_type_count_view")
    agg_columns = ("device_type", "device_name")
    if "type_counts" not in run.store:
        devices = run.table("device").select("device_id", *agg_columns)
        counts = materialized.count_by_group(devices, *agg_columns)
        run.store.commit({"counted_devices": devices, "type_counts": counts})

    def refresh_view(batch: DataFrame) -> BatchEffect:
        statements, counters = filter_new_rows(batch, run.store, run.job)
        is_allowed = get_guard_violation(model.DEVICE_GUARDS["device_table"]).isNull()
        effects = StatementEffects(
            sets={"device_name": assigns("device_name") & is_allowed},
            creates=is_op("insert") & F.col("device_type").isin(*model.DEVICE_TYPES),
            removes=is_op("delete"),
        )
        existing = run.store.read("counted_devices", for_batch=statements)
        result = replay(existing, statements, "device_id", effects)
        result = WriteResult(result.rows, stage(result.transitions))
        counts = materialized.refresh_counts(
            run.table("type_counts"), result, *agg_columns
        )
        tables = {
            "counted_devices": to_patch(result, "device_id"),
            "type_counts": counts,
        }
        return BatchEffect(tables, counters)

    view_df = _process_stream(run, "device_change", inbox, refresh_view, "type_counts")
    return view_df.selectExpr("smallint(device_type) AS type", "count")


@job
def stream_committed_statements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Buffer incoming statements until their transaction commits, and return the committed statements.

    Batches must arrive in ``seq`` order. A pending statement is appended to a table once and read
    back only when its transaction commits, so an open transaction can be of any size or age
    without adding cost to later batches.
    """
    run = Run(spark, data_dir, out_dir, "stream_committed_statements")

    def emit_committed(batch: DataFrame) -> BatchEffect:
        progress = merge_pending_writes(batch, run.store, run.job)
        committed = Append(deduplicate_feed(progress.committed))
        return BatchEffect(
            {"committed_statements": committed, **progress.tables}, progress.counters
        )

    committed = _process_stream(
        run, "device_change", inbox, emit_committed, "committed_statements"
    )
    return committed.select("seq", "txn_id", "op", "device_id", COMMIT_SEQ)


@job
def stream_transaction_apply(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Apply each incoming transaction to the device table atomically when it commits.

    Batches must arrive in ``seq`` order, and a transaction may span any number of them. After each
    batch, the table reflects exactly the committed transactions, without validation. Returns the
    devices, each with the ``commit_seq`` of the last transaction that inserted or updated it.
    """
    run = Run(spark, data_dir, out_dir, "stream_transaction_apply")
    commit_seq_table = "device_commits"
    run.widen("device", "device_change")
    if commit_seq_table not in run.store:
        run.store.commit(
            {
                commit_seq_table: create_empty_df(
                    spark, f"device_id bigint, {COMMIT_SEQ} bigint"
                )
            }
        )
    effects = StatementEffects.standard(DEVICE.without("device_id").names)
    effects = replace(effects, sets={**effects.sets, COMMIT_SEQ: is_op("update")})

    def apply_transactions(batch: DataFrame) -> BatchEffect:
        progress = merge_pending_writes(batch, run.store, run.job)
        committed = stage(progress.committed)
        devices = run.store.read("device", for_batch=committed)
        target_df = devices.withColumn(COMMIT_SEQ, F.lit(None).cast("long"))
        result = replay(target_df, committed, "device_id", effects, COMMIT_ORDER)
        # An insert whose key already exists is a no-op, so exclude it.
        applied_transitions = result.transitions.filter(
            f"after IS NULL OR after.{COMMIT_SEQ} IS NOT NULL"
        )
        result = WriteResult(result.rows, applied_transitions).staged()
        tables = {
            "device": result.select(devices.columns),
            commit_seq_table: to_patch(result, "device_id"),
        }
        return BatchEffect(tables | progress.tables, progress.counters)

    device_commits = _process_stream(
        run, "device_change", inbox, apply_transactions, commit_seq_table
    )
    return run.table("device").join(device_commits, "device_id", "left")
