"""Horizontally fragmented accounts and vertically fragmented devices, in four databases behind three views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.statements import assigns, is_op
from tablewarden.operators import mutations, screening
from tablewarden.operators.fragments import FRAGMENT
from tablewarden.operators.relational import semi_join, anti_join, union_all
from tablewarden.plans.staging import run_concurrently, stage
from tablewarden.smarthome.model import (
    ACCOUNT_FRAGMENTS,
    DEVICE_FRAGMENTS,
    EMAIL_SUFFIXES,
)
from tablewarden.smarthome.provisioning import build_owned_devices_query
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.split_devices import FULL_DEVICES_VIEW
from tablewarden.sources.datasets import (
    Dataset,
    estimate_bucket_count,
    write_partitioned,
)
from tablewarden.sources.store import Append, TableWrite

# In this model, the parameters fragment also stores the device's owner.
_PARAMETER_COLUMNS = (*DEVICE_FRAGMENTS.groups["parameters"], "account_id")
OWNED_DEVICE_FRAGMENTS = replace(
    DEVICE_FRAGMENTS,
    groups={**DEVICE_FRAGMENTS.groups, "parameters": _PARAMETER_COLUMNS},
)
ACCOUNT_FRAGMENT_TABLES = {
    name: f"split_model/{name}/account" for name in EMAIL_SUFFIXES
}
HALF_TABLES = {
    name: f"split_model/{name}/device" for name in OWNED_DEVICE_FRAGMENTS.groups
}

ACCOUNTS_VIEW = "SELECT * FROM {ru} UNION ALL SELECT * FROM {com}"

Writes = Mapping[str, TableWrite]


def publish_views(run: Run, namespace: str) -> None:
    """Publish the ``accounts``, ``devices`` and ``joined`` views over initially empty tables.

    The size of the source device table determines the bucket count of the device fragments, and the
    distribution of device owners determines the join salting. Neither affects query results.
    """
    accounts = run.source("account")
    devices = run.source("device")
    if ACCOUNT_FRAGMENT_TABLES["ru"] not in run.store:
        empty_dfs = OWNED_DEVICE_FRAGMENTS.split(devices.limit(0))
        num_buckets = estimate_bucket_count(devices)

        def write_empty_fragment(name: str) -> Dataset:
            return run.store.write(
                HALF_TABLES[name],
                empty_dfs[name],
                OWNED_DEVICE_FRAGMENTS.key,
                num_buckets,
            )

        tables = dict(
            zip(
                HALF_TABLES.values(),
                run_concurrently(run.spark, write_empty_fragment, HALF_TABLES),
            )
        )
        run.store.commit(
            tables | dict.fromkeys(ACCOUNT_FRAGMENT_TABLES.values(), accounts.limit(0))
        )

    account_fragments, device_fragments = (
        {
            fragment: run.publish(table, f"{namespace}_{fragment}", name)
            for fragment, table in fragment_tables.items()
        }
        for name, fragment_tables in (
            ("account", ACCOUNT_FRAGMENT_TABLES),
            ("device", HALF_TABLES),
        )
    )
    subqueries = f"({ACCOUNTS_VIEW})", f"({FULL_DEVICES_VIEW})"
    join_sql = build_owned_devices_query(
        ", ".join([*OWNED_DEVICE_FRAGMENTS.columns, "email"]),
        *subqueries,
        accounts,
        devices,
    )
    run.create_database(namespace)
    run.store.publish_view(f"{namespace}.accounts", ACCOUNTS_VIEW, **account_fragments)
    run.store.publish_view(
        f"{namespace}.devices", FULL_DEVICES_VIEW, **device_fragments
    )
    run.store.publish_view(
        f"{namespace}.joined", join_sql, **account_fragments, **device_fragments
    )


def insert(run: Run, accounts: DataFrame, devices: DataFrame) -> Writes:
    """Route accounts to their fragments or the job's rejects table, and split devices by column group."""
    routed = ACCOUNT_FRAGMENTS.route(accounts)
    folder = run.store.folder("split_model/accounts")
    accepted = screening.accepted(routed).select(*accounts.columns, FRAGMENT)
    partitions = write_partitioned(
        accepted, folder, FRAGMENT, [*ACCOUNT_FRAGMENT_TABLES]
    )
    inserts = {ACCOUNT_FRAGMENT_TABLES[name]: rows for name, rows in partitions.items()}
    inserts |= {
        HALF_TABLES[name]: rows
        for name, rows in OWNED_DEVICE_FRAGMENTS.split(devices).items()
    }
    inserts[f"rejects/{run.job}"] = screening.rejected(routed)
    return {table: Append(rows) for table, rows in inserts.items()}


def update_devices(
    run: Run, source: DataFrame, columns: Sequence[str], order_by: str
) -> Writes:
    """Update ``columns`` from each device's latest ``source`` row, in the fragments that contain them."""
    writes = {}
    for name, table in HALF_TABLES.items():
        if update_columns := [
            column
            for column in columns
            if column in OWNED_DEVICE_FRAGMENTS.groups[name]
        ]:
            result = mutations.update_from(
                run.table(table),
                source,
                OWNED_DEVICE_FRAGMENTS.key,
                update_columns,
                order_by,
            )
            writes[table] = result.rows
    return writes


def delete_accounts(run: Run, targets: DataFrame) -> Writes:
    """Delete the stored accounts that match ``targets``, cascading to both device fragments."""
    account_fragments = {
        table: run.table(table) for table in ACCOUNT_FRAGMENT_TABLES.values()
    }
    device_fragments = {table: run.table(table) for table in HALF_TABLES.values()}
    existing_ids = union_all(account_fragments.values()).select("account_id")
    deleted_accounts = stage(semi_join(existing_ids, targets, "account_id"))
    device_owners = device_fragments[HALF_TABLES["parameters"]].select(
        "device_id", "account_id"
    )
    deleted_devices = stage(semi_join(device_owners, deleted_accounts, "account_id"))
    return {
        **{
            table: anti_join(df, deleted_accounts, "account_id")
            for table, df in account_fragments.items()
        },
        **{
            table: df.join(deleted_devices, "device_id", "left_anti")
            for table, df in device_fragments.items()
        },
    }


def _read_views(spark: SparkSession, namespace: str) -> DataFrame:
    columns_by_view = {
        "accounts": ["account_id AS id", "email"],
        "devices": ["device_id AS id", "device_name"],
        "joined": ["device_id AS id", "email", "device_name"],
    }
    return union_all(
        spark.table(f"{namespace}.{view}").selectExpr(
            f"'{view}' AS view_name", *columns
        )
        for view, columns in columns_by_view.items()
    )


def _insert_all(run: Run) -> Writes:
    return insert(run, run.source("account"), run.source("device"))


def _rename_devices(run: Run) -> Writes:
    renames = run.input("device_change").filter(assigns("device_name"))
    return update_devices(run, renames, ["device_name"], "seq")


def _close_accounts(run: Run) -> Writes:
    return delete_accounts(run, run.input("account_change").filter(is_op("delete")))


# Maps each step to its write function and input feeds.
_WRITES = {
    "insert": (_insert_all, []),
    "update": (_rename_devices, ["device_change"]),
    "delete": (_close_accounts, ["account_change"]),
}


@job
def split_views_follow_writes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Insert, update and delete through views over four databases, reading the views after each step.

    The views are published once, over empty tables. Each step is a single commit without validation:
    insert all accounts and devices, set each device's name to the latest one in the feed, then apply
    the feed's account deletes, cascading to devices. Returns every row that appeared in a view, with
    a flag per step indicating whether the row was present after it.
    """
    job_name = "split_views_follow_writes"
    run = Run(spark, data_dir, out_dir, job_name)
    out_dir = run.store.root
    namespace = namespace or f"{run.namespace}_split"
    publish_views(run, namespace)
    snapshots = []
    for step, (build_writes, feeds) in _WRITES.items():
        run = Run(spark, data_dir, out_dir, f"{job_name}/{step}", *feeds)
        if run.pending:
            run.commit(build_writes(run))
        if run.report_table not in run.store:
            run.store.commit({run.report_table: _read_views(spark, namespace)})
        snapshots.append(run.report().withColumn("step", F.lit(step)))
    presence_flags = [
        F.bool_or(F.col("step") == step).alias(f"after_{step}") for step in _WRITES
    ]
    return (
        union_all(snapshots)
        .groupBy("view_name", "id", "email", "device_name")
        .agg(*presence_flags)
    )
