"""Run NumPy and Arrow code over a column in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewarden.llm.columns import with_struct_fields

BATCH_BYTES = 2 * 1024**2
BATCH_ROWS = 10_000

BatchFunction = Callable[[pa.Array], Sequence[pa.Array]]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size to limit Python worker memory use on long texts.

    The setting is not restored because evaluation is lazy. An oversized row gets its own batch.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def with_computed_columns(
    df: DataFrame, input_col: Column | str, schema_ddl: str, batch_fn: BatchFunction
) -> DataFrame:
    """Add the columns declared in ``schema_ddl``, replacing input columns of the same names.

    ``batch_fn`` maps a batch of ``input_col`` to one array per field. Each task has its own copy
    of the function. All other columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.StructArray.from_arrays(batch_fn(batch), schema.names)

    return with_struct_fields(df, compute_batches(input_col))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a partition's rows as tuples, keeping one batch in memory at a time."""
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def make_batch_converter(
    schema_ddl: str,
) -> Callable[[Iterator[tuple]], Iterator[pa.RecordBatch]]:
    """Return a function that converts a task's tuples to record batches with the given schema."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def to_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        while batch_rows := list(islice(rows, BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=schema)

    return to_batches


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return [data or b"" for data in texts.cast(pa.large_binary()).to_pylist()]


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def group_into_lists(
    items: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group items into ``num_lists`` lists by ``parent_indices``, which must be ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(num_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, items)
