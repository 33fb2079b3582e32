"""Reports on accounts, their devices and their pending requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, first_match, is_true
from tablewarden.functions.text import message
from tablewarden.operators.constraints import validate_table
from tablewarden.operators.relational import (
    with_child_counts,
    distinct_keys,
    lookup,
    semi_join,
    with_child_aggregates,
)
from tablewarden.operators.spec import Field, TableSpec
from tablewarden.plans.staging import stage
from tablewarden.smarthome.inputs import read_input, read_inputs
from tablewarden.smarthome.model import (
    ACCOUNT,
    AIR_CONTROLLER,
    BUSINESS_DAY,
    LIGHT,
    SPEAKER,
)
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.routines import (
    register_count_routines,
    register_device_routines,
)
from tablewarden.sources.catalog import create_temp_view

DEVICE_COUNTS = TableSpec(
    "account_device_counts",
    (
        Field("account_id", "bigint", required=True),
        Field("email", "string", required=True),
        Field("devices_count", "bigint", required=True),
    ),
    ACCOUNT.keys,
)


def _devices_by(
    spark: SparkSession, data_dir: str, device_type: int, has_battery: bool
) -> DataFrame:
    register_device_routines(read_input(spark, data_dir, "device"))
    return spark.sql("SELECT * FROM devices_by(?, ?)", [device_type, has_battery])


@job
def devices_by_type_and_power(
    spark: SparkSession,
    data_dir: str,
    *,
    device_type: int = SPEAKER,
    powered_by: bool = False,
) -> DataFrame:
    """List the chip id, name and a formatted message for devices of a type and power source."""
    message_col = message(F.col("chip_id"), " ", F.col("device_name"))
    return _devices_by(spark, data_dir, device_type, powered_by).withColumn(
        "message", message_col
    )


@job
def named_devices_report(
    spark: SparkSession,
    data_dir: str,
    *,
    device_type: int = SPEAKER,
    powered_by: bool = False,
) -> DataFrame:
    """Report devices of the given type and power source that have a non-default name."""
    devices = _devices_by(spark, data_dir, device_type, powered_by)
    message_col = message("device with chip ", F.col("chip_id"), " is named")
    return devices.filter("is_device_named(device_name)").select(
        "chip_id", message_col.alias("message")
    )


@job
def accounts_by_device_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every account with its device count, in ascending order of count.

    Validation fails on a duplicate or null id or email. Ties are broken by id, which avoids skew
    in the sort by spreading the many accounts with equal counts across all tasks.
    """
    register_count_routines(*read_inputs(spark, data_dir, "account", "device"))
    counts = validate_table(
        stage(spark.sql("SELECT * FROM account_device_counts()")), DEVICE_COUNTS
    )
    message_col = message(F.col("email"), " ", F.col("devices_count"))
    return counts.orderBy("devices_count", "account_id").withColumn(
        "message", message_col
    )


@job
def device_count_by_type(
    spark: SparkSession, data_dir: str, *, view: str = "device_count_by_type"
) -> DataFrame:
    """Count devices with a non-null name per type, and register the query as a temp view."""
    by_type = read_input(spark, data_dir, "device").groupBy(
        F.col("device_type").alias("type")
    )
    return create_temp_view(by_type.agg(F.count("device_name").alias("count")), view)


@job
def device_count_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device count for each requesting email, or 0 if the email is unknown."""
    register_count_routines(*read_inputs(spark, data_dir, "account", "device"))
    emails = distinct_keys(read_input(spark, data_dir, "device_request"), "email")
    return emails.selectExpr("email", "device_count(email) AS devices_count")


@job
def request_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the account id and device limit to every request, null where the email is unknown."""
    accounts, requests = read_inputs(spark, data_dir, "account", "device_request")
    limits = accounts.select("email", "account_id", "devices_limit")
    return lookup(requests.select("seq", "email"), limits, "email")


@job
def accounts_with_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List accounts with at least one request."""
    accounts, requests = read_inputs(spark, data_dir, "account", "device_request")
    matched_accounts = accounts.join(
        distinct_keys(requests, "email"), "email", "left_semi"
    )
    return matched_accounts.select("account_id", "email", "devices_limit")


@job
def unknown_request_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requesting emails that have no matching account, with their request counts."""
    accounts, requests = read_inputs(spark, data_dir, "account", "device_request")
    counts = requests.groupBy("email").agg(
        F.count_distinct("seq").alias("request_count")
    )
    return counts.filter("email IS NOT NULL").join(accounts, "email", "left_anti")


@job
def quota_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's device quota usage and pending request count.

    An account is ``open``, ``full`` or ``over``, or ``blocked`` if its limit is null.
    """
    accounts, devices = read_inputs(spark, data_dir, "account", "device")
    requests = read_input(spark, data_dir, "device_request")
    usage = with_child_counts(accounts, devices, "account_id", "device_count")
    usage = with_child_aggregates(
        usage, requests, "email", pending_requests=F.count_distinct("seq")
    )
    remaining = F.col("devices_limit") - F.col("device_count")
    state = first_match(
        {"open": remaining > 0, "full": remaining == 0, "over": remaining < 0},
        "blocked",
    )
    return usage.select(
        "account_id",
        "devices_limit",
        "device_count",
        F.greatest(remaining, F.lit(0)).alias("free_slots"),
        state.alias("state"),
        "pending_requests",
    )


@job
def user_limit_report(
    spark: SparkSession, data_dir: str, *, day: date = BUSINESS_DAY
) -> DataFrame:
    """Compare each account's count of existing members with its user limit on ``day``.

    An active paid upgrade overrides the account's limit. If several are active, the highest applies.
    """
    accounts, memberships, users, upgrades = read_inputs(
        spark, data_dir, "account", "account_user", "app_user", "plus_upgrade"
    )
    active_upgrades = upgrades.filter(
        F.lit(day).between(F.col("create_date"), F.col("expiration_date"))
    )
    upgrade_limits = active_upgrades.groupBy("account_id").agg(
        F.max("new_users_count_limit").alias("raised")
    )
    members = semi_join(memberships, users, "user_id", unique=True)
    member_counts = with_child_aggregates(
        accounts, members, "account_id", member_count=F.count_distinct("user_id")
    )
    is_upgraded = F.isnotnull("raised")
    effective_limit = if_else(is_upgraded, F.col("raised"), F.col("users_count_limit"))
    return member_counts.join(upgrade_limits, "account_id", "left").select(
        "account_id",
        is_upgraded.alias("upgraded"),
        effective_limit.alias("effective_limit"),
        "member_count",
        is_true(F.col("member_count") > effective_limit).alias("over_limit"),
    )


@job
def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account: devices by type, members, groups, favourites and upgrade spending.

    Each child table is aggregated to one row per account before it is joined, which avoids
    join fan-out.
    """
    accounts, devices, favourites = read_inputs(
        spark, data_dir, "account", "device", "favourite"
    )
    memberships, groups, upgrades = read_inputs(
        spark, data_dir, "account_user", "device_group", "plus_upgrade"
    )
    device_types = {
        "speakers": SPEAKER,
        "lights": LIGHT,
        "air_controllers": AIR_CONTROLLER,
    }
    type_counts = {
        name: F.count_if(F.col("device_type") == type_id)
        for name, type_id in device_types.items()
    }
    favourite_counts = favourites.groupBy("device_id").agg(
        F.count_distinct("user_id").alias("fans")
    )
    child_aggregates = [
        (devices, type_counts),
        (memberships, {"member_count": F.count_distinct("user_id")}),
        (groups, {"group_count": F.count("*")}),
        (
            favourite_counts.join(devices, "device_id"),
            {"favourite_count": F.sum("fans")},
        ),
        (upgrades.distinct(), {"upgrade_spend": F.sum("price")}),
    ]
    overview = accounts.select("account_id", "email")
    for child_df, aggregates in child_aggregates:
        overview = with_child_aggregates(overview, child_df, "account_id", **aggregates)
    return overview
