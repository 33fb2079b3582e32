"""Truncate lineage by writing intermediate results to storage shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewarden.session import is_local, lent_settings
from tablewarden.sources import files
from tablewarden.sources.datasets import writer_without_success_file

Item = TypeVar("Item")
Result = TypeVar("Result")

# Without this, shuffle files remain until the JVM garbage-collects their plan.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder configured in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewarden-"))
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/tablewarden/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the checkpoint folder for this run's intermediate results.

    It is deleted when the enclosing ``staging_scope`` ends or, outside a scope, when Spark exits.
    """
    path = new_staging_path(spark, prefix)
    files.make_folder(spark, path)
    if (scope := _scoped_folders.get()) is None:
        files.remove_at_exit(spark, path)
    else:
        scope.append(path)
    return path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch folder and return the reloaded DataFrame.

    Unlike a cache, the staged data survives executor loss, gives the planner accurate size
    statistics and allows column pruning on later reads.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession, "stage"))


def stage_with_count(
    rows: DataFrame, write: Callable[[DataFrame], DataFrame] = stage
) -> tuple[DataFrame, int]:
    """Materialize rows with ``write`` and return them with the row count observed while writing."""
    observation = Observation()
    written = write(rows.observe(observation, F.count("*").alias("row_count")))
    return written, observation.get["row_count"]


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and clean up its intermediate staging and shuffle files."""
    folder = create_scratch_folder(spark, "stage")
    with staging_scope(spark), lent_settings(spark, _SHUFFLE_CLEANUP_CONF):
        schema = _write_and_reload(compute(), folder).schema
    return spark.read.schema(schema).parquet(folder)


def _write_and_reload(rows: DataFrame, folder: str, **options: int) -> DataFrame:
    writer_without_success_file(rows).options(**options).parquet(folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


class LoopState:
    """Staged state passed between loop iterations. At most two iterations are stored at a time.

    Spark reads thousands of rows of a row group at once, so set ``row_group_bytes`` for large rows.
    """

    def __init__(self, row_group_bytes: int | None = None) -> None:
        self._folder: str | None = None
        self._options = (
            {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        )

    def advance(self, rows: DataFrame) -> DataFrame:
        """Stage the next state, then delete the previous one, which must not be used again."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "pass"
        )
        staged = _write_and_reload(rows, self._folder, **self._options)
        if previous_folder:
            files.remove_now(rows.sparkSession, previous_folder)
        return staged


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete all data staged in the block on exit. Those DataFrames must not be used afterwards.

    Yields the list of folders created so far.
    """
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield folders
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            files.remove_now(spark, folder)


@contextmanager
def compact_files(spark: SparkSession) -> Iterator[None]:
    """Use zstd for smaller files in a staging-heavy block, unless the session sets a codec."""
    with lent_settings(spark, _COMPRESSION_CONF):
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action per item concurrently, in the caller's job group, pool and scope."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
