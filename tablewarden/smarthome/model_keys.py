"""Model-wide key maintenance: cascade key changes and deduplicate on declared keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import screening
from tablewarden.operators.constraints import enforce, find_duplicate_keys
from tablewarden.operators.keys import assign_keys
from tablewarden.operators.merging import DeduplicationResult, deduplicate_by_key
from tablewarden.operators.rekeying import RekeyedTable, rekey_model
from tablewarden.operators.relational import lookup, union_all
from tablewarden.plans.staging import run_concurrently, stage
from tablewarden.smarthome.model import (
    DEVICE_GROUP,
    DEVICE_OWNER,
    RELATIONSHIPS,
    TABLES,
)
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources import catalog
from tablewarden.sources.store import Append, TableWrite

_MAPPED_IDS = ("account_id", "device_id")


def build_rekey_writes(
    run: Run, rekeyed: Mapping[str, RekeyedTable], *exclude: str
) -> dict[str, TableWrite]:
    """Build writes for rekeyed tables, appending quarantined rows to ``rejects/<job>/<table>``."""
    writes = {}
    for name in rekeyed.keys() - exclude:
        writes[name] = rekeyed[name].rows
        writes[f"rejects/{run.job}/{name}"] = Append(rekeyed[name].quarantined)
    return writes


def _old_and_new_ids(name: str, table: RekeyedTable) -> DataFrame:
    is_accepted = screening.is_accepted()
    old_ids = {
        key: F.col(key) if key in table.columns else F.lit(None) for key in _MAPPED_IDS
    }
    new_ids = {
        key: table.new(key) if key in table.columns else F.lit(None) for key in old_ids
    }
    other_id_cols = [key for key in ("user_id", "group_id") if key in table.columns]
    return table.marked.select(
        F.lit(name).alias("table_name"),
        *[col.cast("long").alias(f"old_{key}") for key, col in old_ids.items()],
        F.coalesce(*other_id_cols, F.lit(None).cast("long")).alias("other_id"),
        (~is_accepted).alias("quarantined"),
        *[
            F.when(is_accepted, col).cast("long").alias(f"new_{key}")
            for key, col in new_ids.items()
        ],
    )


@job
def model_rekey_cascade(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    account_map: DataFrame | str | None = None,
    device_map: DataFrame | str | None = None,
) -> DataFrame:
    """Cascade new account and device keys through the model and report the old and new IDs.

    Each map is a DataFrame or table path whose first two columns are the old and new keys.
    If neither is given, accounts and devices are renumbered from 1 in existing key order. Orphans
    and their descendants are quarantined so they cannot match a reassigned parent key. All tables
    are updated in one commit, and the same maps are never applied twice.
    """
    map_sources = {"account": account_map, "device": device_map}
    key_maps, checksums, last_keys = {}, {}, {}
    for name, source in map_sources.items():
        if source is not None:
            df = (
                catalog.read_source(spark, source)
                if isinstance(source, str)
                else source
            )
            key_maps[name] = stage(
                df.select(df.columns[:2]).toDF(TABLES[name].key, "new_key")
            )
            checksum = F.sum(F.xxhash64("*").cast("decimal(38)"))
            (checksums[name],) = key_maps[name].agg(checksum).first()
    run = Run(spark, data_dir, out_dir, "model_rekey_cascade", **checksums)
    if not run.pending:
        return run.report()

    tables = run.model_tables()
    if not key_maps:
        fk_checked = screening.reject_orphans(
            tables["device"], tables["account"], DEVICE_OWNER
        )
        to_renumber = {
            "account": tables["account"],
            "device": screening.accepted(fk_checked),
        }
        for name, df in to_renumber.items():
            key = TABLES[name].key
            numbered, last_keys[name] = assign_keys(df.select(key), "new_key", key)
            key_maps[name] = numbered.select(key, "new_key")
    rekeyed = rekey_model(tables, RELATIONSHIPS, key_maps)
    id_mappings = union_all(
        _old_and_new_ids(name, table) for name, table in rekeyed.items()
    )
    report = id_mappings.groupBy(id_mappings.columns).agg(
        F.count("*").alias("row_count")
    )
    run.commit(build_rekey_writes(run, rekeyed), last_keys, report=report)
    return run.report()


def _reassign_group_links(links: DataFrame, groups: DeduplicationResult) -> DataFrame:
    """Remap links from duplicate groups to the surviving group, rejecting cross-account moves."""
    group_map = groups.removed.selectExpr(
        "group_id",
        "true AS _removed",
        "IF(account_id = kept.account_id, kept.group_id, NULL) AS _heir",
    )
    joined = lookup(links, group_map, "group_id")
    is_orphan = F.expr("_removed AND _heir IS NULL")
    joined = screening.reject_where(
        joined, is_orphan, "missing_parent", "group_removed"
    )
    return joined.withColumn("group_id", F.coalesce("_heir", "group_id")).drop(
        "_removed", "_heir"
    )


@job
def model_key_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate tables on their declared keys and report the merged row count per surviving row.

    Among groups with the same email and name, the oldest is kept. Device links of the duplicates
    are reassigned to it if the groups share an account, and removed otherwise. Memberships,
    favourites and group links keep one row per pair, and each account keeps its latest-expiring
    upgrade. Removed rows go to ``rejects/<job>/<table>``, and all five tables change in one commit.
    """
    run = Run(spark, data_dir, out_dir, "model_key_repair")
    groups = deduplicate_by_key(
        run.table("device_group"), DEVICE_GROUP.keys[1], F.expr("~group_id")
    )
    links = stage(_reassign_group_links(run.table("group_device"), groups))
    inputs = {
        name: run.table(name) for name in ("account_user", "favourite", "plus_upgrade")
    }
    inputs["group_device"] = TABLES["group_device"].conform(screening.accepted(links))

    def deduplicate(name: str) -> DeduplicationResult:
        priority = F.col("expiration_date") if name == "plus_upgrade" else None
        return deduplicate_by_key(inputs[name], TABLES[name].keys[0], priority)

    deduped = {
        "device_group": groups,
        **dict(zip(inputs, run_concurrently(spark, deduplicate, inputs))),
    }
    duplicate_keys = (
        find_duplicate_keys(deduped[name].kept, key)
        for name in deduped
        for key in TABLES[name].keys
    )
    enforce(
        union_all(duplicate_keys), "duplicate", "A declared key would still repeat."
    )

    removed = {name: result.removed.drop("kept") for name, result in deduped.items()}
    orphaned_links = screening.rejected(links).withColumn("row_count", F.lit(1))
    removed["group_device"] = union_all([removed["group_device"], orphaned_links])
    report = union_all(
        result.kept.select(
            F.lit(name).alias("table_name"),
            *[
                F.col(key).alias(f"id_{n}")
                for n, key in enumerate(TABLES[name].keys[0], 1)
            ],
            *{"expiration_date", "merged_rows"}.intersection(result.kept.columns),
        )
        for name, result in deduped.items()
    )
    tables = {name: result.kept.drop("merged_rows") for name, result in deduped.items()}
    quarantine = {
        f"rejects/{run.job}/{name}": Append(df) for name, df in removed.items()
    }
    output_cols = ["table_name", "id_1", "id_2", "expiration_date", "merged_rows"]
    run.commit(tables | quarantine, report=report.select(output_cols))
    return run.report()
