"""Load jobs that enforce a table's declared constraints, through the catalog or on write."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.functions.conditions import if_else, contains_any
from tablewarden.operators import screening
from tablewarden.operators.checked_writes import CheckedWrite, write_checked
from tablewarden.operators.spec import Field, TableSpec
from tablewarden.plans.staging import (
    run_concurrently,
    create_scratch_folder,
    staging_scope,
)
from tablewarden.smarthome.model import DEVICE, TABLES
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources import catalog, declared, files
from tablewarden.sources.datasets import Dataset, write_partitioned
from tablewarden.sources.literals import from_rows

log = logging.getLogger(__name__)

_VALUES = DEVICE.without("device_id").alter("device_type", dtype="int")
DECLARED_DEVICE = TableSpec(
    "declared_device", (Field("line_id", "bigint"), *_VALUES.fields)
)

LOAD_REPORT = TableSpec(
    "load_report",
    (
        Field("table_name", "string"),
        Field("row_count", "bigint"),
        Field("last_key", "bigint"),
        Field("published", "boolean"),
        Field("rule", "string"),
        Field("violation_count", "bigint"),
    ),
)

# Store entry for the latest load, whose files may not have been moved to the table's folder yet.
_STAGING_TABLE = f"{DECLARED_DEVICE.name}/arriving"
_REJECTED = "rejected"


def _partition_lines_by_columns(
    lines: DataFrame,
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Partition lines by the columns they provide, validating and counting them in the same pass.

    The ``shape`` partition key is a bitmask with a 1 for each provided value column and a 0 for
    each omitted one. Lines that violate a length limit go to a separate partition.
    """
    provided_flags = {name: ~contains_any("omitted", [name]) for name in _VALUES.names}
    lines = lines.withColumns(
        {
            name: F.when(is_provided, F.col(name))
            for name, is_provided in provided_flags.items()
        }
    )
    lines = screening.reject_with_reason(
        lines, "invalid", declared.first_length_violation(DECLARED_DEVICE)
    )
    column_mask = F.concat(
        *[if_else(is_provided, "1", "0") for is_provided in provided_flags.values()]
    )

    observation = Observation()
    spark = lines.sparkSession
    lines = lines.withColumn(
        "shape", if_else(screening.is_accepted(), column_mask, _REJECTED)
    ).observe(
        observation,
        F.array_join(F.collect_set("shape"), " ").alias("shapes"),
        F.count_if(screening.is_accepted()).alias("stored"),
        F.count(screening.REASON).alias(_REJECTED),
    )
    partition_values = [
        _REJECTED,
        *(
            f"{bits:0{len(provided_flags)}b}"
            for bits in range(2 ** len(provided_flags))
        ),
    ]
    partitions = write_partitioned(
        lines, create_scratch_folder(spark, "lines"), "shape", partition_values
    )
    metrics = observation.get
    values_to_read = {_REJECTED, *metrics.pop("shapes").split()}
    return {value: partitions[value].read(spark) for value in values_to_read}, metrics


def _load(run: Run, table: str) -> None:
    """Insert the lines into a staging table, so an interrupted load leaves the target unchanged."""
    lines_by_mask, counts = _partition_lines_by_columns(run.input("device_import"))
    rejected = lines_by_mask.pop(_REJECTED)
    staging_folder = f"{run.store.folder('declared_loads')}/{uuid.uuid4().hex}"
    with catalog.passing_twin(run.spark, table, staging_folder) as staging_table:
        for column_mask, lines in sorted(lines_by_mask.items()):
            provided_columns = [
                name for name, bit in zip(_VALUES.names, column_mask) if bit == "1"
            ]
            declared.insert_columns(
                lines.select("line_id", *provided_columns), staging_table
            )
    counters = {f"{status}_lines/{run.job}": count for status, count in counts.items()}
    folders = {
        _STAGING_TABLE: staging_folder,
        DECLARED_DEVICE.name: run.store.folder(DECLARED_DEVICE.name),
    }
    tables = {
        name: Dataset([path], DECLARED_DEVICE.schema) for name, path in folders.items()
    }
    run.commit(tables, counters=counters, screened=rejected)
    log.info(
        "%s takes %d lines and rejects %d.", table, counts["stored"], counts[_REJECTED]
    )


def _promote_staged_files(run: Run, table: str, folder: str) -> None:
    if _STAGING_TABLE in run.store:
        (staging_folder,) = run.store.folders(_STAGING_TABLE).paths
        for name in files.list_folder(run.spark, staging_folder):
            files.move(run.spark, f"{staging_folder}/{name}", f"{folder}/{name}")
        run.spark.catalog.refreshTable(table)


@job
def declared_table_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Load import lines into a catalog table with length limits and defaults, and return it.

    Each line is inserted without its omitted columns, so the table's defaults apply. The table
    also applies defaults to plain SQL inserts from any writer, and rejects inserts that exceed a
    length limit. This job instead quarantines such lines and loads the rest. No other constraints
    are checked.

    A load is committed before its files are moved into the table, so a restart does not duplicate
    lines. Earlier loads and rows from other writers are preserved. The latest load's stored and
    rejected line counts are logged and saved as the counters ``stored_lines/<job>`` and
    ``rejected_lines/<job>``.
    """
    run = Run(spark, data_dir, out_dir, "declared_table_load", "device_import")
    table = f"{run.create_database(namespace or run.namespace)}.{DECLARED_DEVICE.name}"
    folder = run.store.folder(DECLARED_DEVICE.name)
    if not spark.catalog.tableExists(table):
        files.make_folder(spark, folder)
        declared.create_external_table(spark, table, DECLARED_DEVICE, folder)
    elif files.qualify_path(spark, catalog.location(spark, table)) != folder:
        raise StatementRejectedError(
            "table_exists", f"{table} belongs to another store."
        )
    _promote_staged_files(run, table, folder)
    if run.pending:
        with staging_scope(spark):
            _load(run, table)
        _promote_staged_files(run, table, folder)
    return spark.table(table)


def _report_rows(result: CheckedWrite) -> list[tuple]:
    summary = result.table, result.row_count, result.last_key, not result.violations
    return [
        (*summary, *violation) for violation in result.violations.items() or [(None, 0)]
    ]


@job
def checked_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each model table in one pass, and publish it only if it meets its column constraints.

    Violation counts and the last key are computed during the write. A valid table is published as
    ``checked/<table>``, with its key counter. An invalid table is not published, so its last valid
    version remains. Returns one row per table and violated rule, with a null rule for valid tables.
    """
    run = Run(spark, data_dir, out_dir, "checked_table_load")

    def load_table(spec: TableSpec) -> CheckedWrite:
        return write_checked(
            run.input(spec.name), spec, run.store.folder(f"checked/{spec.name}")
        )

    results = run_concurrently(spark, load_table, TABLES.values())
    tables = {}
    last_keys = {}
    for result in results:
        with run.refusals.attempt(f"load {result.table}"):
            tables[f"checked/{result.table}"] = result.accepted()
            if result.last_key is not None:
                last_keys[f"checked/{result.table}"] = result.last_key
    rows = [row for result in results for row in _report_rows(result)]
    run.commit(tables, last_keys, report=from_rows(spark, LOAD_REPORT, rows))
    return run.report()
