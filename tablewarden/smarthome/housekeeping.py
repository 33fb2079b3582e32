"""Table maintenance jobs: single statements, and a batch that applies several atomically."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.statements import is_op
from tablewarden.operators import mutations, screening
from tablewarden.operators.constraints import find_orphans
from tablewarden.operators.keys import assign_keys
from tablewarden.operators.relational import distinct_keys
from tablewarden.operators.transactions import Tables, apply_batch
from tablewarden.smarthome import model
from tablewarden.smarthome.model import ACCOUNT, BUSINESS_DAY, DEVICE, DEVICE_GUARDS
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.store import Append


def _with_numbered_names(tables: Tables) -> Tables:
    has_default_name = F.col("device_name") == model.DEFAULT_NAME
    assignments = {"device_name": model.numbered_name()}
    write = mutations.update(
        tables["device"], has_default_name, assignments, DEVICE_GUARDS["device_table"]
    )
    return {"device": write.rows}


def _with_orphans_adopted(tables: Tables) -> Tables:
    orphans = find_orphans(tables["device"], tables["account"], model.DEVICE_OWNER)
    reassigned = orphans.withColumn("account_id", F.lit(model.DEFAULT_OWNER))
    write = mutations.update_from(
        tables["device"], reassigned, "device_id", ["account_id"]
    )
    return {"device": write.rows}


@job
def open_requested_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Insert an account for every valid unknown email in one statement, and return all accounts.

    Keys are assigned in email order, and all other columns get their defaults.
    """
    run = Run(spark, data_dir, out_dir, "open_requested_accounts")
    accounts = run.table("account")
    request_emails = distinct_keys(run.input("device_request"), "email")
    new_emails = request_emails.join(accounts, "email", "left_anti")
    valid_emails = screening.accepted(
        screening.reject_invalid(new_emails, ACCOUNT.only("email"))
    )
    keyed, last_key = assign_keys(
        valid_emails, "account_id", "email", run.last_key(ACCOUNT)
    )
    write = mutations.insert(accounts, keyed, ACCOUNT, today)
    run.commit({"account": Append(write.inserted)}, {"account": last_key})
    return run.table("account")


@job
def number_default_named_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the key into stored device names that are still the default, as on new inserts."""
    run = Run(spark, data_dir, out_dir, "number_default_named_devices")
    run.commit(_with_numbered_names({"device": run.table("device")}))
    return run.table("device")


@job
def refresh_group_emails(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh each group's denormalized owner email. Groups without an account are unchanged."""
    run = Run(spark, data_dir, out_dir, "refresh_group_emails")
    groups = run.table("device_group")
    accounts = run.table("account")
    write = mutations.update_from(groups, accounts, "account_id", ["email"])
    run.commit({"device_group": write.rows})
    return run.table("device_group")


@job
def archive_expired_upgrades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = BUSINESS_DAY,
) -> DataFrame:
    """Move upgrades that expired before today to ``expired_upgrades``, and return the rest."""
    run = Run(spark, data_dir, out_dir, "archive_expired_upgrades")
    write = mutations.delete(
        run.table("plus_upgrade"), F.col("expiration_date") < today
    )
    run.commit({"plus_upgrade": write.rows, "expired_upgrades": Append(write.deleted)})
    return run.table("plus_upgrade")


@job
def drop_favourites_of_deleted_devices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the favourites of every device that the feed deletes, and return the rest."""
    run = Run(spark, data_dir, out_dir, "drop_favourites_of_deleted_devices")
    deletes = run.input("device_change").filter(is_op("delete"))
    write = mutations.delete_matching(run.table("favourite"), deletes, "device_id")
    run.commit({"favourite": write.rows})
    return run.table("favourite")


@job
def tidy_devices_atomically(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically reassign orphaned devices to the default account and number default names.

    The batch is rolled back if it leaves a device orphaned or with a name that is too long.
    """
    run = Run(spark, data_dir, out_dir, "tidy_devices_atomically")
    tables = {name: run.table(name) for name in ("account", "device")}
    steps = [_with_orphans_adopted, _with_numbered_names]
    changed_tables = {}
    with run.refusals.attempt("tidy the devices"):
        changed_tables = apply_batch(
            tables, steps, [DEVICE.only("device_name")], [model.DEVICE_OWNER]
        )
    run.commit(changed_tables)
    return run.table("device")
