"""Admit device requests subject to each account's device quota."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.statements import assigns, get_first_deletes
from tablewarden.operators import screening
from tablewarden.operators.quota import (
    EXCEEDED,
    HELD,
    LIMIT,
    admit_with_quota_changes,
    filter_within_quota,
)
from tablewarden.operators.relational import with_child_counts, lookup, union_all
from tablewarden.operators.views import JoinedView, ViewInsertResult
from tablewarden.plans.staging import stage
from tablewarden.smarthome import model
from tablewarden.smarthome.inputs import read_inputs
from tablewarden.smarthome.model import ACCOUNT, BUSINESS_DAY, DEFAULT_LIMIT, DEVICE
from tablewarden.smarthome.provisioning import link_databases
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.view_writes import commit_insert, validate_requests
from tablewarden.sources.literals import from_rows

LINKED_VIEW = JoinedView(
    replace(
        ACCOUNT.only("account_id", "email", "devices_limit"), name="linked/account"
    ),
    replace(DEVICE.without("description", "powered_by"), name="linked/device"),
    "email",
    model.DEVICE_GUARDS["linked_view"],
)

# Speaker updates that the lifecycle job attempts in order. The view allows only the last one.
SPEAKER_NAME = "alice"
LIFECYCLE_UPDATES = (
    {"email": "moved@example.com"},
    {"device_type": model.LIGHT},
    {"device_name": SPEAKER_NAME},
)


def get_device_usage(accounts: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the email, device count and device limit of each account."""
    device_counts = with_child_counts(accounts, devices, "account_id", HELD)
    return device_counts.select(
        "email", HELD, F.col("devices_limit").cast("int").alias(LIMIT)
    )


def get_limit_changes(account_feed: DataFrame) -> DataFrame:
    """Return the distinct updates that set a device limit without assigning id or email."""
    is_limit_update = assigns("devices_limit") & ~assigns(
        *model.ACCOUNT_IDENTITY_GUARD.columns
    )
    changes = account_feed.filter(is_limit_update).withColumnRenamed(
        "devices_limit", LIMIT
    )
    return changes.select("account_id", "seq", LIMIT).distinct()


def admit_requests(
    view: JoinedView,
    accounts: DataFrame,
    devices: DataFrame,
    requests: DataFrame,
    last_keys: Mapping[str, int],
    today: date = BUSINESS_DAY,
    narrow: bool = False,
) -> ViewInsertResult:
    """Insert requests through a view, rejecting invalid, duplicate and over-quota ones.

    See ``JoinedView.insert`` for ``narrow``.
    """
    requests = validate_requests(requests, devices)
    usage = get_device_usage(accounts, devices)
    admitted = stage(
        filter_within_quota(requests, usage, "email", "seq", DEFAULT_LIMIT)
    )
    result = view.insert(
        accounts, admitted, "seq", last_keys, today, bounded=True, narrow=narrow
    )
    over_quota = screening.accepted(requests).join(admitted, "seq", "left_anti")
    rejected = union_all([over_quota, screening.rejected(requests)])
    return replace(
        result, rejected=screening.reject_where(rejected, F.lit(True), EXCEEDED)
    )


@job
def quota_admission(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Admit requests in order up to each account's quota, creating accounts for unknown emails.

    Returns every request as ``admitted``, ``invalid``, ``duplicate`` or ``quota_exceeded``.
    """
    run = Run(spark, data_dir, out_dir, "quota_admission", "device_request")
    if run.pending:
        tables = run.table("account"), run.table("device"), run.input("device_request")
        result = admit_requests(
            model.ACCOUNT_DEVICES, *tables, run.last_keys(ACCOUNT, DEVICE), today
        )
        result = replace(
            result, rejected=result.rejected.withColumn("message", model.quota_notice())
        )
        commit_insert(
            run,
            result,
            "admitted",
            ["seq", "email", "status", "account_id", "device_id"],
        )
    return run.report()


@job
def quota_admission_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admit or reject requests interleaved with limit changes and deletes that free slots.

    Returns every request that has an email, with the device count and limit at that point.
    """
    accounts, devices, requests, account_feed, device_feed = read_inputs(
        spark,
        data_dir,
        "account",
        "device",
        "device_request",
        "account_change",
        "device_change",
    )
    emails = accounts.select("account_id", "email")
    deleted_devices = devices.join(
        get_first_deletes(device_feed, "device_id"), "device_id"
    )
    decisions = admit_with_quota_changes(
        requests.select("email", "seq").dropna().distinct(),
        get_device_usage(accounts, devices),
        lookup(
            deleted_devices.select("account_id", "seq"), emails, "account_id", "inner"
        ),
        lookup(get_limit_changes(account_feed), emails, "account_id", "inner"),
        "email",
        DEFAULT_LIMIT,
    )
    return decisions.withColumnsRenamed(
        {HELD: "devices_before", LIMIT: "devices_limit"}
    )


@job
def linked_databases_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Populate empty account and device databases through one view, then update and delete.

    Requests are admitted up to the default limit. Updates to email and type are rejected.
    Speakers are renamed to ``alice``, then all devices with that name are deleted. Returns every
    account left-joined to its remaining devices.
    """
    run = Run(spark, data_dir, out_dir, "linked_databases_lifecycle", "device_request")
    view = LINKED_VIEW
    if run.pending:
        accounts = from_rows(spark, view.parent, [])
        devices = from_rows(spark, view.child, [])
        initial_keys = {view.parent.name: 0, view.child.name: 0}
        result = admit_requests(
            view, accounts, devices, run.input("device_request"), initial_keys
        )
        accounts = result.parents
        devices = result.children

        is_speaker = F.col("device_type") == model.SPEAKER
        for assignments in LIFECYCLE_UPDATES:
            with run.refusals.attempt(
                f"assign {', '.join(assignments)} through the view"
            ):
                devices = view.update(accounts, devices, is_speaker, assignments).rows
        devices = view.delete(
            accounts, devices, F.col("device_name") == SPEAKER_NAME
        ).rows
        tables = {view.parent.name: accounts, view.child.name: devices}
        run.commit(tables, result.last_keys, screened=result.verdicts)
    link_databases(run, namespace or run.namespace, view.parent.name, view.child.name)
    emails = run.table(view.parent.name).select("account_id", "email")
    return emails.join(run.table(view.child.name), "account_id", "left")
