"""Delete accounts under each referential action while keeping related tables consistent."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.functions.statements import is_op, deduplicate_feed
from tablewarden.operators import referential
from tablewarden.operators.mutations import delete_matching
from tablewarden.operators.referential import ReferentialAction, ParentChildTables
from tablewarden.operators.relational import (
    with_child_counts,
    semi_join,
    union_all,
    with_match_flag,
)
from tablewarden.operators.spec import ForeignKey
from tablewarden.plans.staging import run_concurrently, stage
from tablewarden.smarthome.copies import find_other_pii_tables, erase_from_copies
from tablewarden.smarthome.model import (
    ACCOUNT_CREATOR,
    DEVICE_OWNER,
    RELATIONSHIPS,
    TABLES,
)
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.datasets import Dataset, schema_to_ddl, write_partitioned
from tablewarden.sources.store import Append

log = logging.getLogger(__name__)


def account_deletes(run: Run) -> DataFrame:
    """Return the delete statements from the account change feed."""
    deletes = run.input("account_change").filter(is_op("delete"))
    return deletes.select("seq", "account_id", "fk_action")


def delete_sequentially(run: Run) -> tuple[ParentChildTables, DataFrame]:
    """Apply the account deletes in order, each with its own referential action."""
    tables = run.table("account"), run.table("device")
    deletes = deduplicate_feed(account_deletes(run))
    return referential.run_deletes(*tables, DEVICE_OWNER, deletes, "fk_action")


def _bulk_delete(run: Run, action: ReferentialAction) -> None:
    """Delete all targeted accounts atomically. A rejection is recorded and changes nothing."""
    if not run.pending:
        return
    writes = {}
    with run.refusals.attempt(f"delete accounts under {action}"):
        tables = run.table("account"), run.table("device")
        result = referential.delete_parents(
            *tables, DEVICE_OWNER, account_deletes(run), action
        )
        writes["account"] = result.parents
        if action is not ReferentialAction.NO_ACTION:
            writes["device"] = result.children
    run.commit(writes)


def _delete_and_reassign_devices(
    run: Run, action: ReferentialAction, fk: ForeignKey, flag_column: str
) -> DataFrame:
    """Bulk delete accounts under an action that keeps devices, and flag those whose owner changed.

    ``flag_column`` is written to the device table's files but excluded from its schema.
    """
    if run.pending:
        accounts = run.table("account")
        devices = run.table("device")
        deletes = account_deletes(run)
        writes = {}
        report = devices.withColumn(flag_column, F.lit(False))
        with run.refusals.attempt(f"delete accounts under {action}"):
            result = referential.delete_parents(
                accounts, devices, fk, deletes, action, flag_column
            )
            report = run.store.write("device", result.children)
            without_flag = replace(report, schema=schema_to_ddl(devices))
            writes = {"account": result.parents, "device": without_flag}
        run.commit(writes, report=report)
    return run.report().select("device_id", "chip_id", "account_id", flag_column)


def _count_removed_keys(removed: Mapping[str, DataFrame]) -> DataFrame:
    """Count removed rows per table and primary key."""
    keys = union_all(
        rows.selectExpr(
            f"'{name}' AS table_name",
            *[
                f"{column} AS id_{n}"
                for n, column in enumerate(TABLES[name].keys[0], 1)
            ],
        )
        for name, rows in removed.items()
    )
    return keys.groupBy("table_name", "id_1", "id_2").agg(
        F.count("*").alias("row_count")
    )


@job
def delete_accounts_no_action(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the targeted accounts unless any of them owns a device, and report which ones do."""
    run = Run(spark, data_dir, out_dir, "delete_accounts_no_action", "account_change")
    _bulk_delete(run, ReferentialAction.NO_ACTION)
    accounts = run.table_before("account").select("account_id", "email")
    targets = semi_join(accounts, account_deletes(run), "account_id")
    targets = with_match_flag(
        targets, run.table("account"), "account_id", "remains", unique=True
    )
    with_counts = with_child_counts(
        targets, run.table_before("device"), "account_id", "blocking_devices"
    )
    outcome = if_else(F.col("remains"), "refused", "deleted")
    return with_counts.withColumn("outcome", outcome).drop("remains")


@job
def delete_accounts_cascade(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the targeted accounts and their devices, and return the remaining devices.

    Both tables change in one commit, so an interrupted run can't leave orphaned devices.
    """
    run = Run(spark, data_dir, out_dir, "delete_accounts_cascade", "account_change")
    _bulk_delete(run, ReferentialAction.CASCADE)
    return run.table("device").select("device_id", "chip_id", "account_id")


@job
def delete_accounts_set_null(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    owner_required: bool = False,
) -> DataFrame:
    """Delete the targeted accounts and set the owner of their devices to null.

    With ``owner_required``, the statement is rejected if any device would be affected.
    """
    job_name = "delete_accounts_set_null"
    run = Run(
        spark,
        data_dir,
        out_dir,
        job_name,
        "account_change",
        owner_required=owner_required,
    )
    fk = replace(DEVICE_OWNER, required=owner_required)
    return _delete_and_reassign_devices(run, ReferentialAction.SET_NULL, fk, "cleared")


@job
def delete_accounts_set_default(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the targeted accounts and reassign their devices to the default account.

    The statement is rejected if a device needs reassigning and that account is missing or targeted.
    """
    run = Run(spark, data_dir, out_dir, "delete_accounts_set_default", "account_change")
    return _delete_and_reassign_devices(
        run, ReferentialAction.SET_DEFAULT, DEVICE_OWNER, "moved"
    )


@job
def referential_actions_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply account deletes in order, each with its own action, and return the remaining rows."""
    run = Run(spark, data_dir, out_dir, "referential_actions_run", "account_change")
    if run.pending:
        result, outcomes = delete_sequentially(run)
        run.commit(
            {"account": result.parents, "device": result.children}, screened=outcomes
        )
    accounts = run.table("account")
    devices = run.table("device")
    return union_all(
        [
            accounts.selectExpr("'account' AS entity", "account_id AS id"),
            devices.selectExpr(
                "'device' AS entity", "device_id AS id", "account_id AS owner_id"
            ),
        ]
    )


@job
def account_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase the targeted accounts and all dependent rows, and return the deleted keys.

    Devices, groups, memberships, upgrades, favourites and group links are deleted in the same
    commit as the accounts, as are their rows in the store's fragments, split tables and linked
    databases. Users are retained. So are earlier reports, rejects and audits, listed in a warning.
    """
    run = Run(spark, data_dir, out_dir, "account_erasure", "account_change")
    if run.pending:
        tables = {name: run.table(name) for name in TABLES if name != "app_user"}
        account_write = delete_matching(
            tables["account"], account_deletes(run), "account_id"
        )
        erased_ids = stage(account_write.deleted.select("account_id"))
        writes = referential.cascade_deletes(
            tables, RELATIONSHIPS, {"account": erased_ids}
        )
        writes["account"] = account_write
        report = _count_removed_keys(
            {name: write.deleted for name, write in writes.items()}
        )
        copy_writes = erase_from_copies(
            run, account_write.deleted, writes["device"].deleted
        )
        if pii_tables := find_other_pii_tables(run, writes | copy_writes):
            log.warning(
                "These tables may still name erased accounts: %s.",
                ", ".join(pii_tables),
            )
        run.commit(writes | copy_writes, report=report)
    return run.report()


@job
def model_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove orphans and childless parents until every relationship holds, and return their keys.

    The rows removed from each table are appended to ``quarantine/<table>``.
    """
    run = Run(spark, data_dir, out_dir, "model_repair")
    tables = {name: run.table(name) for name in TABLES}
    flagged = referential.flag_integrity_violations(
        tables, [ACCOUNT_CREATOR, *RELATIONSHIPS]
    )
    del flagged["app_user"]

    def write_table(name: str) -> dict[str, Dataset]:
        folder = run.store.folder(name)
        return write_partitioned(
            flagged[name], folder, referential.REMOVED, ["false", "true"]
        )

    partitions = dict(zip(flagged, run_concurrently(spark, write_table, flagged)))
    repaired = {name: parts["false"] for name, parts in partitions.items()}
    quarantine = {
        f"quarantine/{name}": Append(parts["true"])
        for name, parts in partitions.items()
    }
    report = _count_removed_keys(
        {name: parts["true"].read(spark) for name, parts in partitions.items()}
    )
    run.commit(repaired | quarantine, report=report)
    return run.report()
