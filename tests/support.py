"""Helpers to build small inputs and to compare results."""

from __future__ import annotations

import itertools
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewarden.plans.staging import staging_scope
from tablewarden.smarthome.inputs import SCHEMAS, input_path
from tablewarden.sources import files
from tablewarden.sources.store import Store

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(19,4)": pa.decimal128(19, 4),
    "array<string>": pa.list_(pa.string()),
}


def arrow_schema(ddl: str) -> pa.Schema:
    columns = (column.split() for column in ddl.replace("`", "").split(", "))
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = arrow_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_input(path: Path | str, name: str, rows: Sequence[dict]) -> None:
    """Write a table or feed to one Parquet file. Missing values become null or an empty list."""
    records = [{"assigned": [], "omitted": [], **row} for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema(SCHEMAS[name])), path)


def write_inputs(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all inputs to a directory. Unspecified tables and feeds are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_input(input_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)


def load_inputs(data_dir: str) -> dict[str, list[dict]]:
    """Read each input in a directory into a list of dictionaries."""
    return {
        name: pq.read_table(input_path(data_dir, name)).to_pylist() for name in SCHEMAS
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with each input registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(input_path(data_dir, name)).create_view(name)
    return connection


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def values(df: DataFrame, column: str) -> list:
    """Collect one column into a list, sorted with nulls first."""
    return [row[0] for row in df.select(column).orderBy(column).collect()]


def collect_as_dict(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect two columns into a dictionary, failing on duplicate keys."""
    pairs = df.select(key_column, value_column).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert not extra and not missing, f"surplus {extra}, lacking {missing}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Compare column names, types and rows with those of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = {"varchar": "string", "integer": "int"}
        types = [
            spark_types.get(str(dtype).lower(), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without its expression ids."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def count_parquet_rows(directories: Iterable[str]) -> int:
    """Count the rows of all Parquet files under the given local directories."""
    paths = [Path(directory.removeprefix("file:")) for directory in directories]
    parquet_files = [file for path in paths for file in path.rglob("*.parquet")]
    return sum(pq.read_metadata(file).num_rows for file in parquet_files)


def count_staged_rows(spark: SparkSession, func: Callable[[], object]) -> int:
    """Count the rows staged by ``func``, including loop iterations that are normally cleaned up."""
    with staging_scope(spark) as staging_dirs, pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "remove_now", lambda *_: None)
        func()
        return count_parquet_rows(staging_dirs)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the block's Spark job, input and shuffle metrics, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    metrics["jobs"] = len(jobs)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["rows_read"] += stage.inputRecords()
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()


@contextmanager
def stop_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the nth store commit and expect the block to raise."""
    original_commit = Store.commit
    call_counter = itertools.count(1)

    def commit_with_failure(store: Store, *args) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(store, *args)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with mock.patch.object(Store, "commit", commit_with_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
