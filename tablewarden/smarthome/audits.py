"""Read-only validation of stored tables and incoming writes against the model's constraints."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.functions.conditions import if_else
from tablewarden.functions.statements import assigns, is_op, deduplicate_feed
from tablewarden.functions.text import as_text
from tablewarden.operators import constraints, screening
from tablewarden.operators.defaults import fill_omitted
from tablewarden.operators.relational import lookup, union_all
from tablewarden.operators.rules import get_guard_violation
from tablewarden.smarthome import model
from tablewarden.smarthome.inputs import read_input, read_inputs
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run

log = logging.getLogger(__name__)

# Tables whose last declared key is not enforced by the source systems.
UNENFORCED_KEYS = (
    "account_user",
    "favourite",
    "group_device",
    "plus_upgrade",
    "device_group",
)


@job
def import_rule_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Store the null, length, range and check constraint violations of each import line.

    With ``strict``, the job fails if there are any violations, after storing them.
    """
    run = Run(spark, data_dir, out_dir, "import_rule_violations")
    value_spec = model.DEVICE.without("device_id")
    lines = run.input("device_import")
    run.commit(
        {
            run.job: constraints.find_rule_violations(
                lines, value_spec, ["line_id", "batch_id"]
            )
        }
    )
    if strict:
        constraints.enforce(
            run.table(run.job), "constraint", "Imported lines break device rules."
        )
    return run.table(run.job)


@job
def account_write_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constraint violations in the columns written by account inserts and updates."""

    def is_written(column: str) -> Column:
        return is_op("insert") | assigns(column)

    key = if_else(is_op("update"), F.col("new_account_id"), F.col("account_id"))
    statements = read_input(spark, data_dir, "account_change").withColumn(
        "account_id", key
    )
    violations = constraints.find_rule_violations(
        statements, model.ROUTED_ACCOUNT, ["seq", "op"], is_written
    )
    return violations.distinct()


@job
def chip_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate chip IDs across stored, imported and requested devices."""
    devices, lines, requests = read_inputs(
        spark, data_dir, "device", "device_import", "device_request"
    )
    sources = {
        "stored_count": devices,
        "import_count": lines,
        "request_count": requests.select("seq", "chip_id").distinct(),
    }
    chips = union_all(
        df.select("chip_id", F.lit(name).alias("source"))
        for name, df in sources.items()
    )
    counts = [F.count_if(F.col("source") == name).alias(name) for name in sources]
    chip_counts = chips.filter("chip_id IS NOT NULL").groupBy("chip_id").agg(*counts)
    return chip_counts.filter("stored_count + import_count + request_count > 1")


@job
def model_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values of the keys that are declared in the model but not enforced."""
    violations = []
    for name in UNENFORCED_KEYS:
        key = model.TABLES[name].keys[-1]
        key_columns = [
            as_text(F.col(column)).alias(f"key_{n}") for n, column in enumerate(key, 1)
        ]
        duplicates = constraints.find_duplicate_keys(
            read_input(spark, data_dir, name), key
        )
        violations.append(
            duplicates.select(
                F.lit(name).alias("table_name"), *key_columns, "row_count"
            )
        )
    return union_all(violations)


@job
def model_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each null, length, range or check constraint in all eight tables."""
    violations = union_all(
        constraints.find_rule_violations(
            read_input(spark, data_dir, name), spec, []
        ).select(F.lit(name).alias("table_name"), constraints.RULE)
        for name, spec in model.TABLES.items()
    )
    return violations.groupBy("table_name", constraints.RULE).agg(
        F.count("*").alias("row_count")
    )


@job
def add_device_foreign_key(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Try to add the foreign key from devices to accounts, and list the orphan rows that block it.

    A rejection is logged, or raised if ``strict`` is set. An empty result means that the
    constraint is satisfied.
    """
    accounts, devices = read_inputs(spark, data_dir, "account", "device")
    devices = devices.select("device_id", "chip_id", "account_id")
    try:
        constraints.add_foreign_key(devices, accounts, model.DEVICE_OWNER)
    except StatementRejectedError as error:
        if strict:
            raise
        log.warning("Refused to add the foreign key: %s", error)
        return error.rows
    return devices.limit(0)


@job
def relationship_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the orphan IDs and the parents missing a required child, for all nine relationships."""
    run = Run(spark, data_dir, out_dir, "relationship_audit")
    tables = {name: run.input(name) for name in model.TABLES}
    run.commit({run.job: constraints.audit_relationships(tables, model.RELATIONSHIPS)})
    return run.table(run.job)


@job
def email_collation_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts whose emails collide when case and trailing spaces are ignored."""
    accounts = read_input(spark, data_dir, "account")
    conflicts = constraints.find_collation_conflicts(accounts, "email", "account_id")
    return conflicts.withColumnsRenamed(
        {"folded": "folded_email", "first_id": "first_account_id"}
    )


@job
def cross_account_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find favourites and group links that reference a device owned by another account.

    Both IDs of such a link may exist, so no single foreign key would catch it.
    """
    devices, memberships, favourites, groups, group_links = read_inputs(
        spark,
        data_dir,
        "device",
        "account_user",
        "favourite",
        "device_group",
        "group_device",
    )
    owners = devices.selectExpr("device_id", "account_id AS owner_id").dropna()

    favourite_links = favourites.selectExpr(
        "user_id AS holder_id", "device_id"
    ).dropna()
    members = memberships.selectExpr(
        "user_id AS holder_id", "account_id AS owner_id"
    ).distinct()
    favourites_with_owner = lookup(
        favourite_links, owners, "device_id", "inner"
    ).distinct()

    links = group_links.withColumnRenamed("group_id", "holder_id")
    group_accounts = groups.selectExpr("group_id AS holder_id", "account_id AS home_id")
    links_with_accounts = lookup(
        lookup(links, owners, "device_id", "inner"),
        group_accounts,
        "holder_id",
        like=links,
    )
    violations = {
        "favourite": favourites_with_owner.join(members, members.columns, "left_anti"),
        "group_device": links_with_accounts.filter("home_id != owner_id").distinct(),
    }
    return union_all(
        df.select(F.lit(name).alias("link_table"), "holder_id", "device_id", "owner_id")
        for name, df in violations.items()
    )


@job
def view_check_option(
    spark: SparkSession,
    data_dir: str,
    *,
    device_type: int = model.SPEAKER,
    powered_by: bool = False,
) -> DataFrame:
    """Validate import lines as inserts into a view defined ``WITH CHECK OPTION``.

    The view selects owned devices with the given type and power source. A row that would not be
    visible in it gets the status ``filtered_out`` or ``missing_parent``.
    """
    accounts, lines = read_inputs(spark, data_dir, "account", "device_import")
    view_predicate = (F.col("device_type") == device_type) & (
        F.col("powered_by") == powered_by
    )
    validated = screening.reject_check_option_violations(
        fill_omitted(lines, model.DEVICE), view_predicate
    )
    validated = screening.reject_orphans(validated, accounts, model.REQUIRED_OWNER)
    return screening.finalize_status(validated, "accepted").select("line_id", "status")


@job
def device_update_guards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every update against the guards of the five writable device tables and views."""
    updates = read_input(spark, data_dir, "device_change").filter(is_op("update"))
    guard_results = [
        get_guard_violation(guards, "allowed").alias(target)
        for target, guards in model.DEVICE_GUARDS.items()
    ]
    return deduplicate_feed(updates).select("seq", *guard_results)
