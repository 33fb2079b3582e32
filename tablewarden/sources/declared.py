"""Catalog tables with length constraints and column defaults that apply to all SQL writers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import first_match
from tablewarden.operators.spec import ComputedDefault, Field, TableSpec
from tablewarden.sources.catalog import identifier
from tablewarden.sources.datasets import quote_sql_string


def column_definition(field: Field) -> str:
    """Return a column's DDL, with ``VARCHAR`` for a length limit and ``DEFAULT`` for a default.

    Spark enforces both on Parquet tables. ``NOT NULL`` would be accepted but not enforced.
    """
    dtype = field.dtype if field.max_length is None else f"VARCHAR({field.max_length})"
    default_clause = (
        "" if field.default is None else f" DEFAULT {_to_sql_literal(field.default)}"
    )
    return f"`{field.name}` {dtype}{default_clause}"


def _to_sql_literal(value: object) -> str:
    match value:
        case ComputedDefault.TODAY:
            return "current_date()"
        case str():
            return quote_sql_string(value)
        case date():
            return f"DATE '{value.isoformat()}'"
    return str(value)


def create_external_table(
    spark: SparkSession, name: str, spec: TableSpec, folder: str
) -> None:
    """Create an external table from ``spec`` over the data in ``folder``."""
    columns = ", ".join(map(column_definition, spec.fields))
    storage_clause = f"USING parquet LOCATION {quote_sql_string(folder)}"
    spark.sql(f"CREATE TABLE {identifier(name)} ({columns}) {storage_clause}")


def insert_columns(df: DataFrame, name: str) -> None:
    """Insert rows with a subset of a table's columns. Omitted columns use the table's defaults."""
    target = f"{identifier(name)} ({', '.join(map(identifier, df.columns))})"
    df.sparkSession.sql(f"INSERT INTO {target} SELECT * FROM {{rows}}", rows=df)


def first_length_violation(spec: TableSpec) -> Column:
    """Return the name of the first length constraint a row violates, or null.

    Trailing spaces are ignored because Spark trims them as needed to fit the column.
    """
    return first_match(
        {
            f"{field.name}_length": F.length(F.rtrim(field.name)) > field.max_length
            for field in spec.fields
            if field.max_length is not None
        }
    )
