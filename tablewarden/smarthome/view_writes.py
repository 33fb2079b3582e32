"""Insert, update and delete jobs for the view that joins each device to its owner's email."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.statements import (
    assigns,
    get_first_deletes,
    deduplicate_feed,
)
from tablewarden.functions.text import matches_like
from tablewarden.operators import mutations, screening
from tablewarden.operators.relational import union_all, with_match_flag
from tablewarden.operators.views import ViewInsertResult
from tablewarden.plans.skew import SHARED_SALT, with_shared_salt
from tablewarden.plans.staging import compact_files, run_concurrently, stage
from tablewarden.smarthome import model
from tablewarden.smarthome.model import ACCOUNT, ACCOUNT_DEVICES, BUSINESS_DAY, DEVICE
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.store import Append

# Updates attempted in order by the lifecycle job. The view allows only the first.
LIFECYCLE_UPDATES = (
    {"device_name": "favourite device"},
    {"email": "moved@example.com"},
    {"powered_by": False},
)


def validate_requests(
    requests: DataFrame, existing_devices: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and stage requests, rejecting invalid values and chip IDs already in use."""
    validated = screening.reject_invalid(requests, ACCOUNT.only("email"))
    validated = screening.reject_invalid(validated, model.DEVICE_VALUES)
    return stage(
        screening.reject_duplicates(
            validated, ["chip_id"], "seq", existing_devices, redelivered=True
        )
    )


def get_safe_key_counters(run: Run, *referencing_dfs: DataFrame) -> dict[str, int]:
    """Return both key counters, advancing the account counter past IDs in ``referencing_dfs``.

    Otherwise, a new account could inherit orphaned rows that already reference its ID.
    """
    return {
        "account": run.last_key(ACCOUNT, *referencing_dfs),
        "device": run.last_key(DEVICE),
    }


def commit_insert(
    run: Run, result: ViewInsertResult, status: str, report_columns: Sequence[str]
) -> None:
    """Commit the inserted rows, the rejects, and a report that marks accepted rows as ``status``.

    The report reuses the reject files and reads only ``report_columns`` from them.
    """
    outputs = {
        f"rejects/{run.job}": screening.rejected(result.verdicts),
        f"report/{run.job}": screening.finalize_status(result.accepted, status).select(
            *report_columns
        ),
    }
    rejects, accepted = run_concurrently(
        run.spark, lambda output: run.store.write(*output), outputs.items()
    )
    appends = {
        "account": result.parents,
        "device": result.children,
        f"rejects/{run.job}": rejects,
    }
    report = accepted + rejects
    run.commit(
        {name: Append(rows) for name, rows in appends.items()},
        result.last_keys,
        report=report,
    )


@job
def view_insert_normalize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Normalize flat requests into devices and accounts, creating each missing account once.

    No quota applies. Returns every request as ``inserted``, ``invalid`` or ``duplicate``.
    """
    run = Run(spark, data_dir, out_dir, "view_insert_normalize", "device_request")
    if run.pending:
        requests = validate_requests(run.input("device_request"), run.table("device"))
        last_keys = run.last_keys(ACCOUNT, DEVICE)
        result = ACCOUNT_DEVICES.insert(
            run.table("account"), requests, "seq", last_keys, today
        )
        report_columns = [
            "seq",
            "email",
            "chip_id",
            "status",
            "account_id",
            "create_date",
            "device_id",
        ]
        commit_insert(run, result, "inserted", report_columns)
    return run.report()


@job
def view_rename_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rename devices through the view and return all devices with a ``renamed`` flag.

    The view excludes orphaned devices and rejects updates to a device's owner or parameters.
    """
    run = Run(spark, data_dir, out_dir, "view_rename_devices", "device_change")
    accounts = run.table("account")
    updates = run.input("device_change").filter(assigns("device_name"))
    updates = screening.reject_protected_updates(updates, ACCOUNT_DEVICES.guards)
    updates = screening.reject_invalid(updates, DEVICE.only("device_name"))
    accepted = screening.accepted(updates)
    if run.pending:
        devices = run.table("device")
        device_write = ACCOUNT_DEVICES.update_from(
            accounts, devices, accepted, ["device_name"], "seq"
        )
        run.commit(
            {"device": device_write},
            screened=deduplicate_feed(screening.rejected(updates)),
        )
    devices = run.table("device")
    view_df = ACCOUNT_DEVICES.read(accounts, devices, "left")
    return with_match_flag(
        view_df, accepted, "device_id", "asked", like=devices
    ).selectExpr(
        "chip_id", "email", "device_name", "asked AND email IS NOT NULL AS renamed"
    )


@job
def view_delete_devices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    where: str = f"device_name = '{model.DEFAULT_NAME}'",
) -> DataFrame:
    """Delete devices matching a SQL predicate through the view and return counts per account.

    Accounts are kept even if no devices remain. Devices excluded from the view are counted in a
    single row with a null account.
    """
    run = Run(spark, data_dir, out_dir, "view_delete_devices")
    accounts = run.table("account")
    devices = run.table("device")
    run.commit(
        {"device": ACCOUNT_DEVICES.delete(accounts, devices, F.expr(where)).rows}
    )

    # Count every original device as deleted, then subtract those still in the committed table.
    count_deltas = union_all(
        [
            devices.selectExpr(
                "account_id", "1 AS devices_deleted", "0 AS devices_left"
            ),
            run.table("device").selectExpr(
                "account_id", "-1 AS devices_deleted", "1 AS devices_left"
            ),
            accounts.selectExpr(
                "account_id", "0 AS devices_deleted", "0 AS devices_left", "email"
            ),
        ]
    )
    sums = [F.sum(name).alias(name) for name in ("devices_deleted", "devices_left")]
    account_counts = count_deltas.groupBy("account_id").agg(
        F.max("email").alias("email"), *sums
    )
    matched_account_id = F.when(F.isnotnull("email"), F.col("account_id")).alias(
        "account_id"
    )
    return account_counts.groupBy(matched_account_id, "email").agg(*sums)


def _write_lifecycle(run: Run, today: date) -> None:
    view = ACCOUNT_DEVICES
    accounts = run.table("account")
    devices = run.table("device")
    requests = validate_requests(run.input("device_request"), devices)
    last_keys = get_safe_key_counters(run, devices)
    result = view.insert(accounts, requests, "seq", last_keys, today, narrow=True)

    deletes = get_first_deletes(run.input("account_change"), "account_id")
    accounts_to_clear = accounts.join(deletes, "account_id")
    accounts = accounts.unionByName(result.parents)
    all_devices = devices.unionByName(model.number_default_names(result.children))
    all_devices = with_shared_salt(all_devices, ["account_id"])
    devices = mutations.delete_matching(
        all_devices, accounts_to_clear, "account_id"
    ).rows

    has_ru_email = matches_like(F.col("email"), model.EMAIL_SUFFIXES["ru"])
    for assignments in LIFECYCLE_UPDATES:
        with run.refusals.attempt(f"assign {', '.join(assignments)} through the view"):
            devices = view.update(
                accounts, devices, has_ru_email, assignments, like=all_devices
            ).rows
    tables = {"account": Append(result.parents), "device": devices.drop(SHARED_SALT)}
    run.commit(tables, result.last_keys, screened=requests)


@job
def joined_view_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Insert, delete and update through the view, then return its final contents.

    Inserts the requests, then deletes the devices of accounts deleted in the feed while keeping
    the accounts. Renames devices of ``.ru`` accounts. Email and power updates are rejected.
    """
    run = Run(
        spark,
        data_dir,
        out_dir,
        "joined_view_lifecycle",
        "device_request",
        "account_change",
    )
    if run.pending:
        with compact_files(spark):
            _write_lifecycle(run, today)
    view_df = ACCOUNT_DEVICES.read(run.table("account"), run.table("device"))
    return view_df.select(
        "chip_id", "email", "device_name", "device_type", "powered_by"
    )
