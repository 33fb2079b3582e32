"""Create, migrate, move and reload the model's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewarden.operators import screening
from tablewarden.operators.constraints import validate_table, profile_nulls
from tablewarden.operators.keys import renumber_keys
from tablewarden.operators.materialized import build_unique_view
from tablewarden.operators.rekeying import rekey_model
from tablewarden.operators.relational import lookup, union_all
from tablewarden.operators.spec import TableSpec
from tablewarden.plans.skew import fits_broadcast, pieces_per_key
from tablewarden.smarthome.model import (
    ACCOUNT,
    ACCOUNT_CREATOR,
    DEVICE,
    RELATIONSHIPS,
    TABLES,
)
from tablewarden.smarthome.model_keys import build_rekey_writes
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.view_upkeep import LIMIT_VIEW, NAME_VIEW, VIEWS
from tablewarden.sources import catalog

# Migration enforces not-null and unique constraints, but not length or range limits.
STRICT_ACCOUNT = (
    ACCOUNT.alter("last_login_date", required=True)
    .alter("creator_id", required=True)
    .alter("email", max_length=None)
    .alter("users_count_limit", bounds=None)
    .alter("devices_limit", bounds=None)
)

COUNT_BY_TYPE_VIEW = """
    SELECT device_type AS type, count(device_name) AS count FROM {devices} GROUP BY device_type
"""
OWNED_DEVICES_VIEW = """
    SELECT {columns}
    FROM (SELECT *, pmod(xxhash64(device_id), {salts}) AS salt FROM {devices})
    JOIN (SELECT *, explode(sequence(0L, {salts} - 1)) AS salt FROM {accounts})
    USING (account_id, salt)
"""
CROSS_DATABASE_TABLES = {"account": "accounts/account", "device": "devices/device"}


def build_owned_devices_query(
    columns: str,
    account_table: str,
    device_table: str,
    accounts: DataFrame,
    devices: DataFrame,
) -> str:
    """Return SQL that joins devices to accounts, salting skewed account IDs."""
    num_salts = (
        None if fits_broadcast(accounts) else pieces_per_key(devices, ["account_id"])
    )
    return OWNED_DEVICES_VIEW.format(
        columns=columns,
        accounts=account_table,
        devices=device_table,
        salts=num_salts or "1L",
    )


def _define_owned_devices(
    run: Run, name: str, account_table: str, device_table: str
) -> DataFrame:
    output_cols = "chip_id, email, device_name, device_type"
    dfs = map(run.spark.table, (account_table, device_table))
    query = build_owned_devices_query(output_cols, "{accounts}", "{devices}", *dfs)
    return run.store.publish_view(
        name, query, accounts=account_table, devices=device_table
    )


def provision(run: Run, namespace: str, replace: bool = False) -> None:
    """Create the database and load any missing model tables, or all of them with ``replace``.

    The store tracks loaded tables, so one missing from the catalog is re-registered unchanged.
    A table that exists only in the catalog is treated as externally owned and skipped.
    """
    run.create_database(namespace)
    sources = {f"{namespace}.{name}": name for name in TABLES}
    to_publish = [
        table
        for table in sources
        if replace or not run.spark.catalog.tableExists(table)
    ]
    if to_load := [table for table in to_publish if replace or table not in run.store]:
        run.store.commit({table: run.input(sources[table]) for table in to_load})
    for table in to_publish:
        run.publish(table, namespace, sources[table])


def _map_reloaded_keys(
    existing: DataFrame, reloaded: DataFrame, spec: TableSpec
) -> DataFrame:
    """Map existing keys to reloaded keys via the alternate key, or to null if unmatched."""
    key, alt_key = spec.key, spec.keys[1]
    row_num = (
        F.row_number().over(Window.partitionBy(*alt_key).orderBy(key)).alias("_place")
    )
    new_keys = reloaded.select(*alt_key, row_num, F.col(key).alias("new_key"))
    joined = existing.select(*alt_key, row_num, key).join(
        new_keys, [*alt_key, "_place"], "left"
    )
    return joined.select(key, "new_key")


def link_databases(
    run: Run, namespace: str, account_table: str, device_table: str
) -> DataFrame:
    """Publish the account and device tables in separate databases and return their join view."""
    return _define_owned_devices(
        run,
        f"{run.create_database(namespace)}.account_devices",
        run.publish(account_table, f"{namespace}_accounts", "account"),
        run.publish(device_table, f"{namespace}_devices", "device"),
    )


@job
def provision_model_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Create and load the eight model tables, and return row and null counts for every column.

    Tables that exist, or that an earlier session has loaded into this store, are kept unless
    ``replace`` is set. A table is published only once fully loaded, so an interrupted run can be
    resumed. Counts are taken after a second provisioning pass to show that it is idempotent.
    """
    run = Run(spark, data_dir, out_dir, "provision_model_tables")
    namespace = namespace or run.namespace
    provision(run, namespace, replace)
    provision(run, namespace)
    return union_all(
        profile_nulls(catalog.read_source(spark, f"{namespace}.{name}")).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in TABLES
    )


@job
def account_migration(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Migrate accounts to a schema that requires an existing creator, renumbering keys in order.

    Accounts with an unknown creator are quarantined. One atomic commit replaces the old table and
    publishes ``account_key_map``, so an interruption cannot lose accounts. The same commit
    cascades the new keys to all child tables. Child rows without a migrated account, and their
    descendants, go to ``rejects/account_migration/<table>``.
    """
    run = Run(spark, data_dir, out_dir, "account_migration")
    if run.pending:
        users = run.table("app_user")
        accounts = screening.reject_orphans(
            run.table("account"), users, ACCOUNT_CREATOR
        )
        keyed, last_key = renumber_keys(accounts, "account_id", screening.is_accepted())
        migrated = screening.accepted(keyed)
        key_map = keyed.selectExpr(
            "old_account_id AS account_id", "account_id AS new_key"
        )
        existing = {**run.model_tables(), "account": key_map.select("account_id")}
        rekeyed = rekey_model(existing, RELATIONSHIPS, {"account": key_map})
        tables = {
            **build_rekey_writes(run, rekeyed, "account"),
            "account": validate_table(migrated, STRICT_ACCOUNT),
            "account_key_map": migrated.select("old_account_id", "account_id"),
        }
        run.commit(tables, {"account": last_key}, screened=keyed)

    mapped = run.table("account").join(run.table("account_key_map"), "account_id")
    report = union_all(
        [screening.finalize_status(mapped, "migrated"), run.table(f"rejects/{run.job}")]
    )
    value_cols = [
        "email",
        "users_count_limit",
        "last_login_date",
        "create_date",
        "creator_id",
    ]
    return report.selectExpr(
        "old_account_id", "status", "account_id AS new_account_id", *value_cols
    )


@job
def account_schema_move(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Move the account table to a temporary schema and back, and return its rows at both stages.

    The move is metadata-only, so its cost is independent of table size. The temporary schema is
    dropped afterwards.
    """
    run = Run(spark, data_dir, out_dir, "account_schema_move")
    namespace = run.create_database(namespace or run.namespace)
    source_table = f"{namespace}.account"
    catalog.save_table(
        run.source("account"), source_table, run.store.folder(source_table), "replace"
    )
    with catalog.passing_database(spark, f"{namespace}_transit") as temp_schema:
        catalog.rename_table(spark, source_table, f"{temp_schema}.account")
        moved = catalog.read_source(spark, f"{temp_schema}.account")
        catalog.rename_table(spark, f"{temp_schema}.account", source_table)
    stages = {"moved": moved, "returned": catalog.read_source(spark, source_table)}
    return union_all(
        df.select(F.lit(name).alias("stage"), "*") for name, df in stages.items()
    )


@job
def cross_database_devices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Store accounts and devices in separate databases and return the cross-database join view."""
    run = Run(spark, data_dir, out_dir, "cross_database_devices")
    run.commit(
        {target: run.source(name) for name, target in CROSS_DATABASE_TABLES.items()}
    )
    return link_databases(
        run, namespace or run.namespace, *CROSS_DATABASE_TABLES.values()
    )


@job
def reload_and_publish_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Reload accounts and devices with keys starting at 1, and rebuild the dependent views.

    Devices are remapped to their account's new key, and orphans are quarantined. Foreign keys in
    the other tables are remapped by account email and device chip ID, and unmatched rows are also
    quarantined. All tables, both key counters, the lookup table and the materialized view are
    updated in one commit.
    """
    run = Run(spark, data_dir, out_dir, "reload_and_publish_views")
    accounts, last_account_id = renumber_keys(run.input("account"), "account_id")

    devices = run.input("device").withColumnRenamed("account_id", "old_account_id")
    devices = lookup(
        devices, accounts.select("old_account_id", "account_id"), "old_account_id"
    )
    is_orphan = F.isnotnull("old_account_id") & F.isnull("account_id")
    devices = screening.reject_where(devices, is_orphan, "missing_parent")
    devices, last_device_id = renumber_keys(
        devices, "device_id", screening.is_accepted()
    )
    valid_devices = DEVICE.conform(screening.accepted(devices))
    views = {
        NAME_VIEW: valid_devices,
        LIMIT_VIEW.name: build_unique_view(accounts, LIMIT_VIEW),
    }
    tables = {
        "account": ACCOUNT.conform(accounts),
        "device": valid_devices,
        **{name: VIEWS[name].lay_out(run.store, df) for name, df in views.items()},
    }
    old_ids = {key: F.col(f"old_{key}") for key in ("device_id", "account_id")}
    orphans = DEVICE.conform(
        screening.rejected(devices).withColumns(old_ids), "status", "reason"
    )
    quarantine = {f"rejects/{run.job}/device": orphans}
    existing = run.model_tables()
    key_maps = {
        spec.name: _map_reloaded_keys(existing[spec.name], tables[spec.name], spec)
        for spec in (ACCOUNT, DEVICE)
    }
    existing.update(
        {name: existing[name].select(TABLES[name].key) for name in key_maps}
    )
    foreign_keys = [fk for fk in RELATIONSHIPS if fk.child not in key_maps]
    child_writes = build_rekey_writes(
        run, rekey_model(existing, foreign_keys, key_maps), *key_maps
    )
    run.commit(
        tables | quarantine | child_writes,
        {"account": last_account_id, "device": last_device_id},
    )

    namespace = namespace or run.namespace
    table_names = {table: run.publish(table, namespace) for table in tables}
    count_view_name = f"{namespace}.device_count_by_type"
    run.store.publish_view(
        count_view_name, COUNT_BY_TYPE_VIEW, devices=table_names["device"]
    )
    _define_owned_devices(
        run,
        f"{namespace}.account_devices",
        table_names["account"],
        table_names["device"],
    )

    output_cols = ["device_id", "chip_id", "device_name", "device_type", "account_id"]
    emails = spark.table(table_names["account"]).select("account_id", "email")
    return lookup(
        spark.table(table_names["device"]).select(output_cols), emails, "account_id"
    )
