"""Manage databases, tables and views in the Spark catalog.

All tables are external, so replacing, renaming or dropping one is a metadata-only operation: no
data is copied, no files are deleted, and active readers are unaffected.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tablewarden.errors import StatementRejectedError
from tablewarden.plans.staging import new_staging_path
from tablewarden.sources import files
from tablewarden.sources.datasets import Dataset, quote_sql_string, write_dataset

IfExists = Literal["keep", "replace", "refuse"]


def identifier(name: str) -> str:
    """Validate and quote a SQL identifier, which may be qualified."""
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(
            f"Names consist of letters, digits and underscores, unlike {name!r}."
        )
    return ".".join(f"`{part}`" for part in name.split("."))


def read_source(
    spark: SparkSession, name_or_path: str, schema: str | None = None
) -> DataFrame:
    """Read a catalog table or view, or Parquet files if ``name_or_path`` contains a slash."""
    if "/" not in name_or_path:
        return spark.table(name_or_path)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(name_or_path)


def create_database(spark: SparkSession, name: str, folder: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {identifier(name)} LOCATION {quote_sql_string(folder)}"
    )


@contextmanager
def passing_database(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary database and drop it on exit if it is empty."""
    folder = new_staging_path(spark, "database")
    spark.sql(f"CREATE DATABASE {identifier(name)} LOCATION {quote_sql_string(folder)}")
    try:
        yield name
    finally:
        if (
            spark.sql(f"SHOW TABLES IN {identifier(name)}")
            .filter("NOT isTemporary")
            .isEmpty()
        ):
            spark.sql(f"DROP DATABASE {identifier(name)} RESTRICT")


@contextmanager
def passing_twin(spark: SparkSession, name: str, folder: str) -> Iterator[str]:
    """Create a temporary table with the definition of ``name`` in a new folder and yield its name.

    The table is dropped on exit, but its files are kept.
    """
    temp_table = f"{name}_{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    like_clause = f"LIKE {identifier(name)} LOCATION {quote_sql_string(folder)}"
    spark.sql(f"CREATE TABLE {identifier(temp_table)} {like_clause}")
    try:
        yield temp_table
    finally:
        drop_table(spark, temp_table)


def table_names(spark: SparkSession, database: str) -> list[str]:
    """Return the lowercase qualified names of a database's tables and views, if it exists."""
    if not spark.catalog.databaseExists(database):
        return []
    entries = spark.sql(f"SHOW TABLES IN {identifier(database)}").collect()
    return [
        f"{database}.{entry.tableName}".lower()
        for entry in entries
        if not entry.isTemporary
    ]


def location(spark: SparkSession, name: str) -> str:
    """Return a table's storage location."""
    return _describe_table(spark, name)["location"]


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, keeping its data files."""
    if spark.catalog.tableExists(name):
        _require_external(spark, name)
        spark.sql(f"DROP TABLE {identifier(name)}")


def register_table(spark: SparkSession, name: str, dataset: Dataset) -> None:
    """Register a dataset as the table ``name``, replacing any existing table."""
    drop_table(spark, name)
    dataset.declare(spark, identifier(name))


def save_table(
    rows: DataFrame, name: str, folder: str, if_exists: IfExists = "refuse"
) -> None:
    """Save ``rows`` as a table, registering it in the catalog only after the write completes."""
    if if_exists not in ("keep", "replace", "refuse"):
        raise ValueError(f"if_exists is keep, replace or refuse, not {if_exists!r}.")
    spark = rows.sparkSession
    if if_exists == "keep" and spark.catalog.tableExists(name):
        return
    if if_exists == "refuse":
        _require_absent(spark, name)
    register_table(spark, name, write_dataset(rows, folder))


def rename_table(spark: SparkSession, source: str, target: str) -> None:
    """Rename a table within or across databases.

    The source is dropped last so that a failure cannot lose the table.
    """
    _require_absent(spark, target)
    _require_external(spark, source)
    metadata = _describe_table(spark, source)
    spark.sql(
        f"CREATE TABLE {identifier(target)} LIKE {identifier(source)} "
        f"LOCATION {quote_sql_string(metadata['location'])}"
    )
    if metadata.get("partition_columns"):
        spark.catalog.recoverPartitions(target)
    drop_table(spark, source)


def create_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create or replace a permanent view over catalog tables and return it as a DataFrame."""
    spark.sql(f"CREATE OR REPLACE VIEW {identifier(name)} AS {query}")
    return spark.table(name)


def create_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return it as a DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {identifier(name)} AS JSON").first()[0]
    )


def _require_absent(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        raise StatementRejectedError(
            "table_exists", f"There is a table {name} already."
        )


def _require_external(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise StatementRejectedError(
            "not_external", f"Dropping {name} could remove its files."
        )
