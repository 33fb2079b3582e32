"""Shared column expressions for corpus operators, and helpers that avoid column name collisions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.sparse_join import join_sparse
from tablewarden.plans.skew import join_many_to_one

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, as defined by ``split_words``."""
    return F.size(split_words(text)).cast("long")


def total(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum the integer-valued ``value_fn`` over the elements of an array."""
    return F.aggregate(
        items, F.lit(0).cast("long"), lambda acc, item: acc + value_fn(item)
    )


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in the open interval (0, 1), determined only by the seed and keys."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``fn`` references it repeatedly or in a loop."""
    return F.transform(F.array(value), lambda bound: fn(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing input columns of the same names.

    The struct passes through a generator, which prevents the optimizer from recomputing it for
    each field or for a downstream filter.
    """
    existing_names, alias = {column.lower() for column in df.columns}, "_record"
    while alias in existing_names:
        alias += "_"
    struct_df = df.select("*", F.explode_outer(F.array(struct_col)).alias(alias))
    fields = struct_df.schema[alias].dataType.names
    return struct_df.withColumns({field: F.col(alias)[field] for field in fields}).drop(
        alias
    )


def with_lookup_columns(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    new_columns: Mapping[str, Column],
    like: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Left-join ``lookup_df``, which has one row per key, and add columns computed from the match.

    ``keys`` are computed from ``df``; those also present in ``lookup_df`` are the join keys. Input
    rows are packed into the struct ``_row`` to avoid name collisions. ``new_columns`` may reference
    that struct, the keys and ``lookup_df``, and replace input columns of the same names. Hot keys
    are salted as in ``join_many_to_one``, which also documents ``like``. If few rows match, set
    ``sparse`` to keep unmatched rows out of the shuffle, as in ``join_sparse``.
    """
    packed = df.select(
        F.struct("*").alias("_row"), *[key.alias(n) for n, key in keys.items()]
    )
    join_keys = [name for name in keys if name in lookup_df.columns]
    joined = (join_sparse if sparse else join_many_to_one)(
        packed, lookup_df, join_keys, like=like
    )
    added_struct = F.struct([value.alias(name) for name, value in new_columns.items()])
    columns = {name.lower(): F.col("_row")[name].alias(name) for name in df.columns}
    columns.update(
        {name.lower(): F.col("_added")[name].alias(name) for name in new_columns}
    )
    return joined.select("_row", added_struct.alias("_added")).select(*columns.values())
