"""Common queries on the model tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import in_list
from tablewarden.functions.text import is_upper, matches_like
from tablewarden.operators.relational import count_where, lookup
from tablewarden.operators.spec import Field, TableSpec
from tablewarden.smarthome import model
from tablewarden.smarthome.inputs import read_input, read_inputs
from tablewarden.smarthome.registry import job
from tablewarden.sources.catalog import create_temp_view
from tablewarden.sources.literals import from_rows

TYPE_NAMES = TableSpec(
    "type_names", (model.DEVICE["device_type"], Field("type_name", "string"))
)


@job
def account_devices(
    spark: SparkSession, data_dir: str, *, view: str = "account_devices"
) -> DataFrame:
    """List each owned device with its owner's email, and register the query as a temp view."""
    owned_devices = model.ACCOUNT_DEVICES.read(
        *read_inputs(spark, data_dir, "account", "device")
    )
    output_columns = ["email", "chip_id", "device_name", "device_type", "powered_by"]
    return create_temp_view(owned_devices.select(output_columns), view)


@job
def devices_of_types(
    spark: SparkSession,
    data_dir: str,
    *,
    types: Sequence[int] = tuple(model.DEVICE_TYPES),
) -> DataFrame:
    """List devices of the given types with their type names."""
    devices = read_input(spark, data_dir, "device").select(
        "device_id", "chip_id", "device_type"
    )
    type_names = from_rows(spark, TYPE_NAMES, list(model.DEVICE_TYPES.items()))
    return lookup(
        devices.filter(in_list(F.col("device_type"), types)), type_names, "device_type"
    )


@job
def accounts_by_email_pattern(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = model.EMAIL_SUFFIXES["ru"],
    ignore_case: bool = True,
) -> DataFrame:
    """Find accounts whose email matches a LIKE pattern; ``exactly`` flags case-sensitive matches."""
    accounts = read_input(spark, data_dir, "account").select("account_id", "email")
    matched_accounts = accounts.filter(
        matches_like(F.col("email"), pattern, ignore_case)
    )
    return matched_accounts.withColumn("exactly", matches_like(F.col("email"), pattern))


@job
def device_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all devices, and those with data quality issues in their owner, name or chip id."""
    return count_where(
        read_input(spark, data_dir, "device"),
        devices=F.lit(True),
        ownerless=F.isnull("account_id"),
        with_default_owner=F.col("account_id") == model.DEFAULT_OWNER,
        with_default_name=F.col("device_name") == model.DEFAULT_NAME,
        with_lower_case_chip=~is_upper(F.col("chip_id")),
    )
