"""Build a Spark session tuned for these jobs. They also work with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job has more stages than the default cache holds, so each iteration would recompile them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every Column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def disable_union_output_partitioning(spark: SparkSession) -> None:
    """Disable the reuse of partitioning across unions, which was introduced in Spark 4.1.

    Spark can plan a join or aggregation without a shuffle because all inputs of a union are
    co-partitioned, and then lose that partitioning when it runs the union. At best the job fails
    with "Can't zip RDDs". Evaluation is lazy, so the setting must stay for the whole session.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


@contextmanager
def lent_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``wanted`` settings that are not already set on the session."""
    missing_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tablewarden")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
