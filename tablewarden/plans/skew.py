"""Detect hot keys and salt skewed joins so that one key's rows don't all go to a single task."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot once it would fill a quarter of an average shuffle partition.
HOT_KEYS_PER_PARTITION = 4
# Salt buckets are smaller than that, since hashing distributes them unevenly across partitions.
SALTS_PER_PARTITION = 16
SAMPLE_BYTES_PER_PARTITION = 128 * 1024
# A hash table can't spill, and takes many times the on-disk size of its rows in memory.
HASHED_BYTES_PER_PARTITION = 16 * 1024**2

# The column that ``with_shared_salt`` adds.
SHARED_SALT = "_shared_salt"

_UNKNOWN_SIZE = 2**63 - 1
_SALT = "_salt"

# Hot key detection results, cached by plan. A stale entry can only affect load balancing.
_HOT_KEY_CACHE_SIZE = 256
_hot_key_cache: dict[tuple, str | None] = {}


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(rows: DataFrame) -> float:
    """Return the total stored size of the inputs of ``rows``, or infinity if it is unknown."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return math.inf if size >= _UNKNOWN_SIZE else size


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input size of ``rows`` is within the broadcast join threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def sample_for_planning(rows: DataFrame) -> DataFrame:
    """Sample enough rows to choose a partitioning. Query results never depend on the sample."""
    size = estimate_input_bytes(rows)
    budget = SAMPLE_BYTES_PER_PARTITION * get_shuffle_partitions(rows)
    return rows.sample(budget / size, seed=0) if budget < size < math.inf else rows


def pieces_per_key(rows: DataFrame, keys: Sequence[str]) -> str | None:
    """Return a SQL expression for each key's number of salt buckets, or None if no key is hot.

    The count is 1 for most keys, and grows with a hot key's share of ``rows``. Null is treated
    as a regular key. Only the hashes of hot keys are collected: at most four per partition.
    Results are cached by input plan and key columns.

    Strings that are equal under a collation count as one key. Spark's hash functions would
    distinguish them, so for collated keys a representative value is collected and compared.
    """
    dtypes = dict(rows.dtypes)
    num_partitions = get_shuffle_partitions(rows)
    if any(" collate " in dtypes[key] for key in keys):
        return _salt_count_sql_by_value(rows.select(*keys), num_partitions)
    key_hash = "xxhash64({})".format(
        ", ".join(f"CAST(`{key}` AS {dtypes[key]})" for key in keys)
    )
    hashes = rows.selectExpr(f"{key_hash} AS hash")
    cache_key = (
        hashes._jdf.queryExecution().optimizedPlan().semanticHash(),
        key_hash,
        num_partitions,
    )
    with suppress(KeyError):
        return _hot_key_cache[cache_key]
    if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
        _hot_key_cache.clear()
    return _hot_key_cache.setdefault(
        cache_key, _salt_count_sql_by_hash(hashes, key_hash, num_partitions)
    )


def _find_hot_keys(values: DataFrame, num_partitions: int) -> DataFrame:
    """Return the distinct hot keys in ``values``, with their salt bucket count in ``_pieces``."""
    counts = (
        sample_for_planning(values)
        .groupBy(values.columns)
        .agg(F.count("*").alias("_rows"))
    )
    share = F.try_divide("_rows", counts.selectExpr("sum(_rows)").scalar())
    hot_keys = counts.withColumn("_share", share)
    hot_keys = hot_keys.filter(
        f"_share * {HOT_KEYS_PER_PARTITION * num_partitions} > 1"
    )
    salt_count_sql = f"shiftleft(1L, int(ceil(log2(_share * {SALTS_PER_PARTITION * num_partitions}))))"
    return hot_keys.select(*values.columns, F.expr(salt_count_sql).alias("_pieces"))


def _salt_count_sql_by_hash(
    hashes: DataFrame, key_hash: str, num_partitions: int
) -> str | None:
    by_salt_count = defaultdict(list)
    for hash_value, salt_count in _find_hot_keys(hashes, num_partitions).collect():
        by_salt_count[salt_count].append(f"{hash_value}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(literals)}) THEN {n}L"
        for n, literals in by_salt_count.items()
    ]
    return f"CASE {' '.join(cases)} ELSE 1L END" if cases else None


def _salt_count_sql_by_value(keys: DataFrame, num_partitions: int) -> str | None:
    def build_predicate(key: str, dtype: str, hex_value: str | None) -> str:
        literal = "NULL" if hex_value is None else f"string(X'{hex_value}')"
        return f"`{key}` <=> CAST({literal} AS {dtype})"

    hex_columns = [F.hex(F.col(key).cast("string")) for key in keys.columns]
    cases = []
    for *hex_values, salt_count in (
        _find_hot_keys(keys, num_partitions).select(*hex_columns, "_pieces").collect()
    ):
        predicates = [
            build_predicate(*key, value) for key, value in zip(keys.dtypes, hex_values)
        ]
        cases.append(f"WHEN {' AND '.join(predicates)} THEN {salt_count}L")
    return f"CASE {' '.join(cases)} ELSE 1L END" if cases else None


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows of ``table`` whose key has a null-safe match in ``batch``.

    If only the batch is within the broadcast threshold, a broadcast semi join filters the table
    during the scan, so a small batch never causes a shuffle of a large table.
    """
    if fits_broadcast(table) or not fits_broadcast(batch):
        return table
    batch_keys = batch.selectExpr(
        [f"`{name}` AS `_wanted_{name}`" for name in on]
    ).distinct()
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `_wanted_{name}`" for name in on)
    )
    return table.join(F.broadcast(batch_keys), join_condition, "left_semi")


def filter_to_batch_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter ``table`` to the rows between the batch's minimum and maximum of ``column``.

    The bounds are pushed down to the scan, so a table appended in that order is only partly read.
    """
    return table.filter(
        F.col(column).between(*batch.agg(F.min(column), F.max(column)).first())
    )


def hint_shuffle_hash(side: DataFrame, rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on ``side`` (one row per key) to avoid sorting it and ``rows``.

    No hint is added if either can be broadcast, or if a partition might not fit in memory.
    """
    too_large = estimate_input_bytes(
        side
    ) > HASHED_BYTES_PER_PARTITION * get_shuffle_partitions(side)
    if too_large or fits_broadcast(side) or fits_broadcast(rows):
        return side
    return side.hint("shuffle_hash")


def join_many_to_one(
    rows: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``side`` table with one row per key.

    ``side`` is broadcast if its inputs are within the threshold. Otherwise hot keys are salted,
    and only their ``side`` rows are replicated. The salt is a hash of the row's other IDs (its
    bigint columns), so later filters can still be pushed down. Duplicate rows share a salt and
    are left to Spark's skew join handling. Rows with no other ID are salted by input partition.

    Hot key detection reads ``rows`` an extra time. If ``rows`` is the result of other joins, pass
    their input as ``like`` to read that instead. It must contain every key in ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A many-to-one join keeps no unmatched side rows, so it can't be {how}."
        )
    if fits_broadcast(side):
        return rows.join(F.broadcast(side), list(on), how)
    salt_metadata = (
        rows.schema[SHARED_SALT].metadata if SHARED_SALT in rows.columns else {}
    )
    if salt_metadata.get("on") == list(on):
        return rows.join(
            _replicate_for_salts(side, salt_metadata["pieces"], SHARED_SALT),
            [*on, SHARED_SALT],
            how,
        )
    like = rows if like is None else like
    salt_count_sql = None if fits_broadcast(like) else pieces_per_key(like, on)
    if salt_count_sql is None:
        return rows.join(prefilter_by_keys(side, like, on), list(on), how)

    salted = rows.selectExpr("*", f"{_salt(rows, on, salt_count_sql)} AS {_SALT}")
    return salted.join(
        _replicate_for_salts(side, salt_count_sql, _SALT), [*on, _SALT], how
    ).drop(_SALT)


def with_shared_salt(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Salt hot keys once so that consecutive ``join_many_to_one`` calls share a single shuffle.

    The keys must not change between the joins. Drop the ``SHARED_SALT`` column after the last.
    """
    salt_count_sql = None if fits_broadcast(rows) else pieces_per_key(rows, on)
    if salt_count_sql is None:
        return rows
    salt = F.expr(_salt(rows, on, salt_count_sql))
    return rows.select(
        "*",
        salt.alias(SHARED_SALT, metadata={"on": list(on), "pieces": salt_count_sql}),
    )


def _salt(rows: DataFrame, on: Sequence[str], pieces: str) -> str:
    id_columns = [
        f"`{name}`"
        for name, dtype in rows.dtypes
        if dtype == "bigint" and name not in on
    ]
    hash_args = ", ".join(id_columns) or "spark_partition_id()"
    return f"pmod(xxhash64({hash_args}), {pieces})"


def _replicate_for_salts(side: DataFrame, pieces: str, salt_column: str) -> DataFrame:
    return side.selectExpr("*", f"explode(sequence(0L, {pieces} - 1)) AS {salt_column}")
