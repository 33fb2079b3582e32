"""Jobs that write to the device table and apply the rules those writes trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.statements import get_first_deletes, is_op
from tablewarden.operators import mutations, screening
from tablewarden.operators.relational import get_earliest_records, anti_join, union_all
from tablewarden.operators.replay import StatementEffects, replay
from tablewarden.operators.snapshots import build_column_history
from tablewarden.smarthome import model
from tablewarden.smarthome.loads import (
    PLAIN_DEVICE,
    assign_line_keys,
    screen_owned_lines,
)
from tablewarden.smarthome.model import DEVICE
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.store import Append

AUDIT_TABLE = "device_audit"
WRITABLE_COLUMNS = ("device_name", "description", "account_id")


@job
def device_rules_lifecycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply an insert, a delete and two updates to the device table, enforcing its rules.

    Import lines are inserted, with the device key added to default names. Lights are deleted and
    audited. Speakers are renamed, and an update making them battery-powered is rejected. Returns
    the last state of every device, with a ``deleted`` flag.
    """
    run = Run(spark, data_dir, out_dir, "device_rules_lifecycle", "device_import")
    if run.pending:
        devices = run.table("device")
        lines = screen_owned_lines(
            run.input("device_import"), run.table("account"), devices
        )
        lines, last_key = assign_line_keys(lines, run.last_key(DEVICE))
        new_devices = model.number_default_names(
            DEVICE.conform(screening.accepted(lines))
        )
        deletion = mutations.delete(
            devices.unionByName(new_devices), F.col("device_type") == model.LIGHT
        )

        devices = deletion.rows
        guards = model.DEVICE_GUARDS["device_table"]
        is_speaker = F.col("device_type") == model.SPEAKER
        for assignments in ({"device_name": "my device"}, {"powered_by": True}):
            with run.refusals.attempt(f"assign {', '.join(assignments)} of speakers"):
                devices = mutations.update(
                    devices, is_speaker, assignments, guards
                ).rows

        audit = run.store.write(
            AUDIT_TABLE, model.build_deletion_audit(deletion.deleted)
        )
        tables = {"device": devices, AUDIT_TABLE: Append(audit)}
        run.commit(tables, {"device": last_key}, screened=lines, report=audit)
    return union_all(
        df.select(*PLAIN_DEVICE.names, F.lit(is_deleted).alias("deleted"))
        for df, is_deleted in ((run.table("device"), False), (run.report(), True))
    )


@job
def device_delete_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = model.DELETE_NOTICE,
) -> DataFrame:
    """Apply the feed's deletes, and append one audit record per deleted device."""
    run = Run(
        spark, data_dir, out_dir, "device_delete_audit", "device_change", prefix=prefix
    )
    if run.pending:
        deletes = get_first_deletes(run.input("device_change"), "device_id")
        devices_with_delete_seq = run.table("device").join(deletes, "device_id", "left")
        deletion = mutations.delete(devices_with_delete_seq, F.isnotnull("seq"))
        audit = run.store.write(
            AUDIT_TABLE, model.build_deletion_audit(deletion.deleted, prefix)
        )
        run.commit(
            {"device": deletion.rows.drop("seq"), AUDIT_TABLE: Append(audit)},
            report=audit,
        )
    return run.report().select("device_id", "seq", "chip_id", "device_name", "message")


@job
def device_change_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the device feed as a single write, and store the before and after row images.

    Every statement sees the table as it was before the write: updates and deletes affect only
    existing devices, and the first insert is used for each new ID. No validation is performed.
    """
    run = Run(spark, data_dir, out_dir, "device_change_images", "device_change")
    if run.pending:
        devices = run.table("device")
        feed = run.input("device_change")
        updates_and_deletes = feed.filter(is_op("update", "delete"))
        result = replay(
            devices,
            updates_and_deletes,
            "device_id",
            StatementEffects.without_inserts(WRITABLE_COLUMNS),
        )
        inserts = feed.filter(is_op("insert") & F.isnotnull("device_id"))
        first_inserts = get_earliest_records(
            inserts.select("seq", *DEVICE.names), "device_id", "seq"
        )
        new_devices = anti_join(first_inserts, devices, "device_id", unique=True).drop(
            "seq"
        )
        insert_images = new_devices.withColumn(mutations.CHANGE_TYPE, F.lit("insert"))
        images = run.store.write(
            "device_images", result.changes().unionByName(insert_images)
        )
        tables = {
            "device": result.rows.unionByName(new_devices),
            "device_images": Append(images),
        }
        run.commit(tables, report=images)
    return run.report().select("device_id", mutations.CHANGE_TYPE, *WRITABLE_COLUMNS)


@job
def device_name_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each device's name history, with the feed sequence range when each name was valid."""
    run = Run(spark, data_dir, out_dir, "device_name_history")
    devices = run.input("device")
    feed = run.input("device_change")
    run.commit(
        {run.job: build_column_history(devices, feed, "device_id", "device_name")}
    )
    return run.table(run.job)
