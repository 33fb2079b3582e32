"""Predicates and helpers for statement feeds.

A statement feed has one row per statement: ``seq`` is its sequence number in arrival order, ``op``
is its operation type, and ``assigned`` lists the columns that an update sets. A redelivered
statement appears as a duplicate row with the same ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import contains_any

SEQ = "seq"
OP = "op"
ASSIGNED = "assigned"


def is_op(*ops: str) -> Column:
    """Check whether a statement's operation is one of ``ops``."""
    return F.col(OP).isin(*ops)


def assigns(*columns: str) -> Column:
    """Check whether a statement is an update that sets any of ``columns``, regardless of value."""
    return is_op("update") & contains_any(ASSIGNED, columns)


def get_first_deletes(feed: DataFrame, key: str) -> DataFrame:
    """Return each key that the feed deletes, with the ``seq`` of its first delete."""
    return feed.filter(is_op("delete")).groupBy(key).agg(F.min(SEQ).alias(SEQ))


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop redelivered statements by deduplicating on ``seq``."""
    return feed.dropDuplicates([SEQ])
