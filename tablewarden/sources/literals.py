"""Build small, typed DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewarden.operators.spec import TableSpec


def from_rows(
    spark: SparkSession,
    spec: TableSpec,
    rows: Sequence[Sequence[object]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build a DataFrame from literal ``rows``, using ``columns`` or all columns of ``spec``.

    The rows are embedded in the query plan, so Spark can estimate their size and needs no Python
    worker to read them.
    """
    fields = [spec[name] for name in columns or spec.names]
    records = [
        F.struct(
            *[
                F.lit(value).cast(field.dtype).alias(field.name)
                for field, value in zip(fields, row, strict=True)
            ]
        )
        for row in rows
    ]
    record_type = ", ".join(f"`{field.name}` {field.dtype}" for field in fields)
    record_array = F.array(*records).cast(f"array<struct<{record_type}>>")
    return spark.range(1, numPartitions=1).select(F.inline(record_array))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(null_columns)
