"""Multi-feed streaming jobs that enforce changing quotas and maintain the device owner view."""

from __future__ import annotations

from functools import partial
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.functions.statements import SEQ, get_first_deletes, deduplicate_feed
from tablewarden.operators import quota, screening
from tablewarden.operators.moves import replay_with_key_changes
from tablewarden.operators.quota import HELD, LIMIT
from tablewarden.operators.relational import (
    get_earliest_records,
    lookup,
    semi_join,
    union_all,
)
from tablewarden.operators.replay import StatementEffects, replay
from tablewarden.plans.staging import compact_files, run_concurrently, stage
from tablewarden.smarthome.inputs import SCHEMAS
from tablewarden.smarthome.model import DEFAULT_LIMIT
from tablewarden.smarthome.quotas import get_device_usage, get_limit_changes
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.view_upkeep import OWNER_VIEW, VIEWS, with_view_updates
from tablewarden.sources.datasets import write_partitioned
from tablewarden.sources.store import Append, Patch
from tablewarden.streaming.merged import (
    Batch,
    Feed,
    MergedStream,
    release_in_order,
    has_buffered_rows,
)
from tablewarden.streaming.runner import BATCH_BYTES_SETTING, BatchEffect

# State tables for the live quota: each account's email, the stored devices not yet deleted,
# and each email's device count and limit.
_EMAILS = "live_quota/emails"
_HOLDINGS = "live_quota/devices"
_USAGE = "live_quota/usage"
_DECISION_TABLES = {
    "admitted": "live_quota/admitted",
    "rejected": "rejects/stream_live_quota",
}
_QUOTA_FEEDS = {
    name: Feed(SCHEMAS[name], methodcaller("select", SEQ, *columns))
    for name, columns in {
        "account_change": ("op", "assigned", "account_id", "devices_limit"),
        "device_change": ("op", "device_id"),
        "device_request": (
            "email",
            "chip_id",
            "device_name",
            "device_type",
            "powered_by",
        ),
    }.items()
}
_CHANGE_FEEDS = {
    name: Feed(SCHEMAS[name]) for name in ("account_change", "device_change")
}


def _init_quota_state(run: Run) -> None:
    accounts = run.table("account").select("account_id", "email", "devices_limit")
    emails = run.store.write(
        _EMAILS, get_earliest_records(accounts, "email", "account_id")
    )
    devices = run.table("device").select("device_id", "account_id")
    usage = get_device_usage(emails.read(run.spark), devices)
    run.store.commit({_EMAILS: emails, _HOLDINGS: devices, _USAGE: usage})


def _process_quota_batch(run: Run, in_step: bool, batch: Batch) -> BatchEffect:
    store = run.store
    emails = run.table(_EMAILS).select("account_id", "email")
    ready, buffer_writes, counters = release_in_order(batch, store, run.job, in_step)
    deletes = stage(get_first_deletes(ready["device_change"], "device_id"))
    deleted_devices = stage(
        lookup(store.read(_HOLDINGS, for_batch=deletes), deletes, "device_id", "inner")
    )
    account_events = union_all(
        [deleted_devices, get_limit_changes(ready["account_change"])]
    )
    events = [
        deduplicate_feed(ready["device_request"].dropna(subset="email")),
        lookup(account_events, emails, "account_id", "inner"),
    ]
    requests, changes = events = run_concurrently(run.spark, stage, events)
    releases = changes.filter("device_id IS NOT NULL")
    limits = changes.filter("device_id IS NULL")
    batch_emails = union_all(df.select("email") for df in events)
    usage = stage(
        semi_join(store.read(_USAGE, for_batch=batch_emails), batch_emails, "email")
    )

    quota_args = usage, releases, limits, "email", DEFAULT_LIMIT
    decisions = requests.join(
        quota.admit_with_quota_changes(requests, *quota_args, by_seq=True), SEQ
    )
    decisions = screening.reject_where(decisions, ~F.col("admitted"), quota.EXCEEDED)
    decisions = decisions.withColumn(
        "verdict", if_else(F.col("admitted"), "admitted", "rejected")
    )
    partitions = write_partitioned(
        decisions, store.folder("live_quota"), "verdict", [*_DECISION_TABLES]
    )
    tables = {
        table: Append(partitions[decision])
        for decision, table in _DECISION_TABLES.items()
    }
    tables[_USAGE] = Patch(
        "email",
        quota.compute_updated_usage(
            partitions["admitted"].read(run.spark), *quota_args
        ),
    )
    tables[_HOLDINGS] = Patch(
        "device_id", deleted_devices.select("device_id"), removed=True
    )
    return BatchEffect(tables | buffer_writes, counters)


@job
def stream_live_quota(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
    in_step: bool = True,
) -> DataFrame:
    """Admit or reject incoming requests against each account's changing device count and limit.

    Requests, account changes and device changes arrive in inbox subdirectories named after the
    feeds, and are applied in global seq order. Deletes of stored devices free slots, and updates
    set limits. Counts and limits are initialized from the tables on the stream's first run.

    Disable ``in_step`` if one feed may lag behind another. Rows ahead of the slowest feed are then
    buffered until it catches up. Returns the requests decided so far, with the count and limit at
    decision time.
    """
    run = Run(spark, data_dir, out_dir, "stream_live_quota")
    with compact_files(spark):
        if _USAGE not in run.store:
            _init_quota_state(run)
        stream = MergedStream(run.store, run.job, _QUOTA_FEEDS)
        if inbox is None:
            stream.backfill(
                run.inputs(*_QUOTA_FEEDS),
                SEQ,
                partial(_process_quota_batch, run, in_step),
            )
        else:
            # Size-limited batches can end at a different position in each feed.
            no_size_limit = spark.conf.get(BATCH_BYTES_SETTING, None) is None
            stream.follow(
                inbox, partial(_process_quota_batch, run, in_step and no_size_limit)
            )
        if _DECISION_TABLES["admitted"] not in run.store or (
            in_step and has_buffered_rows(run.store, run.job)
        ):
            stream.idle(partial(_process_quota_batch, run, in_step))
    return union_all(map(run.table, _DECISION_TABLES.values())).selectExpr(
        SEQ,
        "email",
        f"{HELD} AS devices_before",
        f"{LIMIT} AS devices_limit",
        "admitted",
    )


def _apply_changes(run: Run, batch: Batch) -> BatchEffect:
    ready, _, counters = release_in_order(batch, run.store, run.job, in_step=True)
    account_changes = ready["account_change"]
    device_changes = ready["device_change"]
    accounts = run.store.read("account")
    devices = run.store.read("device", for_batch=device_changes)
    device_effects = StatementEffects.standard(
        ["device_name", "device_type", "account_id"]
    )
    writes = {
        "account": replay_with_key_changes(
            accounts,
            account_changes,
            "account_id",
            "new_account_id",
            StatementEffects.standard(["email"]),
        ),
        "device": replay(devices, device_changes, "device_id", device_effects),
    }
    return BatchEffect(with_view_updates(run.store, writes, as_patches=True), counters)


@job
def stream_joined_view_upkeep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Incrementally maintain the materialized view of devices and their owners' emails.

    Account and device changes arrive in inbox subdirectories named after the feeds. Each feed must
    be in seq order, but one may lag behind the other. Statements are applied without validation,
    and an account's key may change to an unused one. Nothing cascades: a device appears in the
    view as long as its ``account_id`` matches an account.

    Each batch patches both tables, joins only their changed rows to the other table, and rewrites
    the affected parts of the view, all in one commit. Returns the materialized view.
    """
    run = Run(spark, data_dir, out_dir, "stream_joined_view_upkeep")
    run.widen("account", "account_change")
    run.widen("device", "device_change")
    if OWNER_VIEW not in run.store:
        run.store.commit(VIEWS[OWNER_VIEW].build(run.store, run.model_tables()))
    stream = MergedStream(run.store, run.job, _CHANGE_FEEDS)
    if inbox is None:
        stream.backfill(run.inputs(*_CHANGE_FEEDS), SEQ, partial(_apply_changes, run))
    else:
        stream.follow(inbox, partial(_apply_changes, run))
    output_cols = [
        "device_id",
        "account_id",
        "email",
        "device_name",
        "int(device_type) AS device_type",
    ]
    return run.table(OWNER_VIEW).selectExpr(output_cols)
