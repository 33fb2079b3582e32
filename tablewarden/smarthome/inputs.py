"""Schemas and readers for the model tables and write feeds in the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewarden.errors import StatementRejectedError
from tablewarden.session import disable_union_output_partitioning
from tablewarden.smarthome.model import TABLES
from tablewarden.sources import catalog, files
from tablewarden.sources.store import Store

_DEVICE_VALUES = (
    "chip_id string, device_name string, description string, device_type int, "
    "powered_by boolean, account_id bigint"
)

# Feeds are unvalidated, so their numeric types are wider than those of the stored tables.
FEED_SCHEMAS = {
    "device_import": (
        "line_id bigint, batch_id bigint, omitted array<string>, device_id bigint, "
        + _DEVICE_VALUES
    ),
    "device_request": (
        "seq bigint, sent_at timestamp, email string, chip_id string, device_name string, "
        "device_type int, powered_by boolean"
    ),
    "account_change": (
        "seq bigint, sent_at timestamp, op string, account_id bigint, assigned array<string>, "
        "new_account_id bigint, email string, users_count_limit int, devices_limit int, "
        "create_date date, fk_action string"
    ),
    "device_change": (
        "seq bigint, txn_id bigint, sent_at timestamp, op string, device_id bigint, "
        "assigned array<string>, " + _DEVICE_VALUES
    ),
}

FEED_ORDER = {**dict.fromkeys(FEED_SCHEMAS, "seq"), "device_import": "line_id"}
SCHEMAS = {
    **{name: spec.schema for name, spec in TABLES.items()},
    **FEED_SCHEMAS,
    "write_sender": "seq bigint, user_id bigint, login_date date",
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of a table or feed, either a Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, declared: bool = True
) -> DataFrame:
    """Read a table or feed with its declared schema, or infer it if ``declared`` is false.

    ``data_dir`` may also be the output directory of earlier jobs, to read their results.
    """
    disable_union_output_partitioning(spark)
    path = input_path(data_dir, name)
    if not files.exists(spark, path):
        return Store(spark, str(data_dir)).read(name)
    return catalog.read_source(spark, path, SCHEMAS[name] if declared else None)


def require_declared_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if the files lack a declared column, which would otherwise be read as all nulls."""
    actual_cols = read_input(spark, data_dir, name, declared=False).columns
    if missing_cols := [
        c for c in StructType.fromDDL(SCHEMAS[name]).names if c not in actual_cols
    ]:
        raise StatementRejectedError(
            "missing_column", f"{name} lacks {', '.join(missing_cols)}."
        )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables or feeds."""
    return [read_input(spark, data_dir, name) for name in names]
