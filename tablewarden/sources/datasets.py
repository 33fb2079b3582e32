"""Immutable, write-once Parquet datasets."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tablewarden.plans.skew import estimate_input_bytes
from tablewarden.sources import files

BUCKET_BYTES = 256 * 1024**2


def schema_to_ddl(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)


def quote_sql_string(value: str) -> str:
    """Quote a string literal for DDL clauses that do not support query parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate a bucket count for ``df`` that uses all cores and avoids oversized files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_input_bytes(df)
    buckets_by_size = (
        math.ceil(size_bytes / BUCKET_BYTES) if math.isfinite(size_bytes) else 0
    )
    max_buckets = int(
        df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    return min(max(parallelism, buckets_by_size), max_buckets)


def writer_without_success_file(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the ``_SUCCESS`` marker.

    The marker is unnecessary because a folder is only published once it is fully written.
    """
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)


@dataclass(frozen=True)
class Dataset:
    """Parquet folders that share a schema, optionally bucketed by a column.

    For range-partitioned datasets (see ``parts``), ``cuts`` holds the partition boundaries as JSON
    and ``part_rows`` holds the approximate row count of each partition.
    """

    paths: Sequence[str]
    schema: str
    bucket_by: str | None = None
    buckets: int = 0
    cuts: str | None = None
    part_rows: Sequence[int] | None = None

    def __add__(self, other: Dataset) -> Dataset:
        return replace(
            self, paths=[*self.paths, *other.paths], cuts=None, part_rows=None
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset. Identically bucketed datasets join on that column without a shuffle."""
        if self.bucket_by is None:
            return spark.read.schema(self.schema).parquet(*self.paths)
        # Spark reads bucketing metadata only from the catalog. The table can be dropped once the
        # plan is resolved.
        temp_table = _generate_temp_name()
        self.declare(spark, temp_table)
        try:
            return spark.table(temp_table)
        finally:
            spark.sql(f"DROP TABLE {temp_table}")

    def declare(self, spark: SparkSession, name: str) -> None:
        """Register the dataset as an external table. All paths must be on the same volume."""
        parent = posixpath.commonprefix([*self.paths]).rpartition("/")[0]
        folders = ",".join(path.removeprefix(f"{parent}/") for path in self.paths)
        location = quote_sql_string(
            f"{parent}/{{{folders}}}" if len(self.paths) > 1 else self.paths[0]
        )
        bucket_clause = ""
        if self.bucket_by:
            bucket_clause = (
                f"CLUSTERED BY (`{self.bucket_by}`) INTO {self.buckets} BUCKETS"
            )
        spark.sql(
            f"CREATE TABLE {name} ({self.schema}) USING parquet {bucket_clause} LOCATION {location}"
        )


def _generate_temp_name() -> str:
    return f"tablewarden_{uuid.uuid4().hex}"


def _generate_unique_path(folder: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}"


def write_dataset(
    df: DataFrame, folder: str, bucket_by: str | None = None, buckets: int = 0
) -> Dataset:
    """Write ``df`` to a new subfolder of ``folder``, with one file per bucket if bucketed."""
    path = _generate_unique_path(folder)
    if bucket_by is None:
        writer_without_success_file(df).parquet(path)
        return Dataset([path], schema_to_ddl(df))
    temp_table = _generate_temp_name()
    writer = writer_without_success_file(df.repartition(buckets, bucket_by)).bucketBy(
        buckets, bucket_by
    )
    writer.sortBy(bucket_by).saveAsTable(temp_table, format="parquet", path=path)
    df.sparkSession.sql(f"DROP TABLE {temp_table}")
    return Dataset([path], schema_to_ddl(df), bucket_by, buckets)


def write_partitioned(
    df: DataFrame, folder: str, partition_column: str, partition_values: Sequence[str]
) -> dict[str, Dataset]:
    """Write one dataset per partition value in a single pass.

    ``partition_column`` must contain only values listed in ``partition_values``.
    """
    path = _generate_unique_path(folder)
    writer_without_success_file(df).partitionBy(partition_column).parquet(path)
    schema = schema_to_ddl(df.drop(partition_column))
    partition_paths = {
        value: f"{path}/{partition_column}={value}" for value in partition_values
    }
    for partition_path in partition_paths.values():
        files.make_folder(df.sparkSession, partition_path)
    return {
        value: Dataset([partition_path], schema)
        for value, partition_path in partition_paths.items()
    }
