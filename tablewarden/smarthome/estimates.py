"""Approximate statistics for sizing a load before running the exact checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import sketches
from tablewarden.operators.relational import with_child_counts, distinct_keys, union_all
from tablewarden.smarthome.inputs import read_input, read_inputs
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run

KEY_COLUMNS = {
    "device_request": ("email", "chip_id"),
    "device_import": ("chip_id", "device_id", "account_id"),
}
PERCENTILES = (50, 90, 99)
CHIP_SUMMARY = "chip_summary"


@job
def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the incoming key columns, alongside their exact counts."""
    return union_all(
        sketches.estimate_distinct_counts(
            read_input(spark, data_dir, name), columns
        ).select(F.lit(name).alias("table_name"), "*")
        for name, columns in KEY_COLUMNS.items()
    )


@job
def approx_device_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of devices per account, for each device limit."""
    accounts, devices = read_inputs(spark, data_dir, "account", "device")
    counts = with_child_counts(accounts, devices, "account_id", "devices")
    return sketches.estimate_percentiles(
        counts, "devices_limit", "devices", PERCENTILES
    ).selectExpr(
        "devices_limit", "pct", "row_count AS account_count", "estimate AS device_count"
    )


@job
def approx_heavy_emails(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the emails that make up at least ``share`` of the request feed, including duplicates."""
    heavy_hitters = sketches.find_heavy_hitters(
        read_input(spark, data_dir, "device_request"), "email", share
    )
    return heavy_hitters.withColumnRenamed("row_count", "row_estimate")


@job
def approx_known_chip_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rebuild: bool = True,
) -> DataFrame:
    """Flag the requested chip IDs that may already be stored, using only a Bloom filter.

    Only flagged chip IDs need the exact check. The filter is persisted, so with ``rebuild=False``
    later batches are checked against it without reading the device table.
    """
    run = Run(spark, data_dir, out_dir, "approx_known_chip_screen")
    block_count_key = f"blocks/{CHIP_SUMMARY}"
    if rebuild or CHIP_SUMMARY not in run.store:
        new_filter = sketches.BloomTable.build(run.source("device"), "chip_id")
        run.commit(
            {CHIP_SUMMARY: new_filter.blocks},
            counters={block_count_key: new_filter.block_count},
        )
    bloom_filter = sketches.BloomTable(
        run.table(CHIP_SUMMARY), run.store.counter(block_count_key)
    )
    chips = distinct_keys(run.input("device_request"), "chip_id").dropna()
    return bloom_filter.test(chips, "chip_id", "maybe_stored")
