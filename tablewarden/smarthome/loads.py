"""Load raw insert records into the device tables."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, first_match, contains_any
from tablewarden.operators import screening
from tablewarden.operators.all_or_nothing import reject_whole_statements
from tablewarden.operators.defaults import fill_omitted
from tablewarden.operators.keys import (
    KeyAssignment,
    assign_keys,
    assign_uuids,
    assign_sequence_keys,
)
from tablewarden.operators.relational import get_latest_records, union_all
from tablewarden.operators.spec import Field, TableSpec
from tablewarden.plans.skew import prefilter_by_keys
from tablewarden.plans.staging import stage
from tablewarden.smarthome.inputs import read_input
from tablewarden.smarthome.model import (
    DEVICE,
    DEVICE_OWNER,
    DEVICE_VALUES,
    REQUIRED_OWNER,
)
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.store import Append

log = logging.getLogger(__name__)

PLAIN_DEVICE = DEVICE.without("description", "account_id")
UUID_DEVICE = replace(
    PLAIN_DEVICE, fields=(*PLAIN_DEVICE.fields, Field("line_id", "bigint"))
).alter("device_id", dtype="string")
DEVICE_SEQUENCE = "sequence/device"


def screen_lines(
    records: DataFrame,
    existing: DataFrame | None = None,
    defaults_spec: TableSpec = DEVICE,
) -> DataFrame:
    """Fill defaults, then reject individual records for invalid values or duplicate chip IDs."""
    validated = screening.reject_invalid(
        fill_omitted(records, defaults_spec), DEVICE_VALUES
    )
    return screening.reject_duplicates(validated, ["chip_id"], "line_id", existing)


def screen_owned_lines(
    records: DataFrame, accounts: DataFrame, devices: DataFrame
) -> DataFrame:
    """Require an explicit reference to an existing account, then apply ``screen_lines``."""
    fk_checked = screening.reject_orphans(records, accounts, REQUIRED_OWNER)
    existing = prefilter_by_keys(devices, records, ["chip_id"])
    return screen_lines(fk_checked, existing, DEVICE.without("account_id"))


def screen_batches(
    records: DataFrame,
    accounts: DataFrame,
    devices: DataFrame,
    spec: TableSpec = DEVICE_VALUES,
) -> DataFrame:
    """Fill defaults and reject any batch with an invalid value, orphan or duplicate chip ID."""
    validated = screening.reject_invalid(fill_omitted(records, DEVICE), spec)
    fk_checked = screening.reject_orphans(validated, accounts, DEVICE_OWNER)
    existing = prefilter_by_keys(devices, records, ["chip_id"])
    return reject_whole_statements(fk_checked, "batch_id", ["chip_id"], existing)


def assign_line_keys(
    records: DataFrame, last_key: int = 0, order_by: tuple[str, ...] = ("line_id",)
) -> KeyAssignment:
    """Assign consecutive surrogate keys to accepted records, replacing any supplied keys."""
    return assign_keys(
        records, "device_id", order_by, last_key, screening.is_accepted()
    )


@job
def import_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill omitted columns of imported records with defaults, preserving explicit nulls."""
    value_cols = DEVICE.without("device_id").names
    records = read_input(spark, data_dir, "device_import")
    return fill_omitted(records, DEVICE, value_cols).select("line_id", *value_cols)


@job
def device_load_identity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load records into a new ``identity_device`` table, with keys from 1 in ``line_id`` order.

    Returns every record with status ``loaded``, ``invalid`` or ``duplicate``.
    """
    run = Run(spark, data_dir, out_dir, "device_load_identity", "device_import")
    if run.pending:
        keyed, last_key = assign_line_keys(screen_lines(run.input("device_import")))
        new_devices = PLAIN_DEVICE.conform(screening.accepted(keyed))
        results = screening.finalize_status(keyed, "loaded")
        report = results.select("line_id", "status", *PLAIN_DEVICE.names)
        table_name = "identity_device"
        run.commit(
            {table_name: new_devices},
            {table_name: last_key},
            screened=keyed,
            report=report,
        )
        log.info("The last key issued for %s is %d.", table_name, last_key)
    return run.report()


@job
def device_load_uuid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    from_chip: bool = False,
) -> DataFrame:
    """Load records into a new ``uuid_device`` table with UUID keys and return its rows.

    Keys are random by default. With ``from_chip``, they are derived from the chip ID and are
    deterministic across loads.
    """
    run = Run(
        spark,
        data_dir,
        out_dir,
        "device_load_uuid",
        "device_import",
        from_chip=from_chip,
    )
    if run.pending:
        records = stage(screen_lines(run.input("device_import")))
        natural_key = "chip_id" if from_chip else None
        keyed = assign_uuids(screening.accepted(records), "device_id", natural_key)
        run.commit({"uuid_device": UUID_DEVICE.conform(keyed)}, screened=records)
    output_cols = [
        "chip_id",
        "line_id",
        "device_name",
        "device_type",
        "powered_by",
        "device_id",
    ]
    return run.table("uuid_device").select(output_cols)


@job
def device_load_sequence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load records into a new ``sequence_device`` table, filling omitted keys from a sequence.

    A sequence value is consumed even if its record is later rejected. The sequence is stored
    separately from the table, so the next load into the same output directory continues it.
    """
    run = Run(spark, data_dir, out_dir, "device_load_sequence", "device_import")
    if run.pending:
        records = fill_omitted(run.input("device_import"), PLAIN_DEVICE)
        records = records.withColumn("drawn", contains_any("omitted", ["device_id"]))
        offset = run.store.counter(DEVICE_SEQUENCE) or 0
        keyed, last_key = assign_sequence_keys(
            records, "device_id", "line_id", F.col("drawn"), offset
        )
        validated = screening.reject_invalid(keyed, PLAIN_DEVICE)
        screened = stage(
            screening.reject_duplicates(validated, PLAIN_DEVICE.keys, "line_id")
        )
        results = screening.finalize_status(screened, "loaded")
        run.commit(
            {"sequence_device": PLAIN_DEVICE.conform(screening.accepted(screened))},
            counters={DEVICE_SEQUENCE: last_key},
            screened=screened,
            report=results.select("line_id", "drawn", "device_id", "chip_id", "status"),
        )
    return run.report()


@job
def insert_if_account_exists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append imported records whose account exists and reject the others individually.

    Returns every record with status ``inserted``, ``missing_parent``, ``invalid`` or ``duplicate``.
    """
    run = Run(spark, data_dir, out_dir, "insert_if_account_exists", "device_import")
    if run.pending:
        accounts = run.table("account")
        devices = run.table("device")
        records = screen_owned_lines(run.input("device_import"), accounts, devices)
        keyed, last_key = assign_line_keys(records, run.last_key(DEVICE))
        results = screening.finalize_status(keyed, "inserted")
        run.commit(
            {"device": Append(DEVICE.conform(screening.accepted(keyed)))},
            {"device": last_key},
            screened=keyed,
            report=results.select(
                "line_id", "account_id", "chip_id", "status", "device_id"
            ),
        )
    return run.report()


@job
def device_append_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append each imported batch atomically, in order, and report its key range.

    A rejected batch consumes no keys, and its chip IDs remain available to later batches.
    """
    run = Run(spark, data_dir, out_dir, "device_append_statements", "device_import")
    if run.pending:
        accounts = run.table("account")
        devices = run.table("device")
        records = screen_batches(run.input("device_import"), accounts, devices)
        keyed, last_key = assign_line_keys(
            records, run.last_key(DEVICE), ("batch_id", "line_id")
        )
        report = keyed.groupBy("batch_id").agg(
            F.count("*").alias("line_count"),
            F.every(screening.is_accepted()).alias("accepted"),
            F.min("device_id").alias("first_key"),
            F.max("device_id").alias("last_key"),
        )
        device_append = Append(DEVICE.conform(screening.accepted(keyed)))
        run.commit(
            {"device": device_append},
            {"device": last_key},
            screened=keyed,
            report=report,
        )
    return run.report()


@job
def device_upsert_by_chip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert devices by chip ID, updating only the name and description of existing devices.

    The latest valid record per chip ID is used, and is rejected if it would change the device type.
    Returns every device with action ``inserted``, ``updated``, ``refused`` or ``untouched``.
    """
    run = Run(spark, data_dir, out_dir, "device_upsert_by_chip", "device_import")
    if run.pending:
        devices = run.table("device")
        records = screening.reject_invalid(
            run.input("device_import"), DEVICE.without("device_id")
        )
        latest = get_latest_records(
            fill_omitted(screening.accepted(records), DEVICE), "chip_id", "line_id"
        )
        candidates = prefilter_by_keys(devices, records, ["chip_id"])
        existing = candidates.select("chip_id", F.struct(DEVICE.names).alias("stored"))
        type_changed = F.expr("device_type != stored.device_type")
        joined = screening.reject_where(
            latest.join(existing, "chip_id", "left"),
            type_changed,
            "refused",
            "parameters",
        )
        is_new = F.isnull("stored")
        keyed, last_key = assign_keys(
            joined, "device_id", "line_id", run.last_key(DEVICE), is_new
        )

        upserts = _build_upsert_rows(screening.accepted(keyed))
        unchanged = devices.join(upserts, "device_id", "left_anti")
        action = first_match({"inserted": is_new, "refused": type_changed}, "updated")
        run.commit(
            {"device": unchanged.unionByName(upserts)},
            {"device": last_key},
            screened=union_all([records, keyed.drop("stored")]),
            report=keyed.select("chip_id", action.alias("action")),
        )
    results = run.table("device").join(run.report(), "chip_id", "left")
    action = "coalesce(action, 'untouched') AS action"
    return results.selectExpr(
        "chip_id", action, "device_name", "description", "device_type"
    )


def _build_upsert_rows(records: DataFrame) -> DataFrame:
    """Return new devices as imported, and ``stored`` rows with any supplied name or description."""
    merged_cols = {}
    for column in DEVICE.names:
        keep_existing = F.isnotnull("stored")
        if column in ("device_name", "description"):
            keep_existing &= contains_any("omitted", [column])
        merged_cols[column] = if_else(
            keep_existing, F.col(f"stored.{column}"), F.col(column)
        )
    return DEVICE.conform(records.withColumns(merged_cols))
