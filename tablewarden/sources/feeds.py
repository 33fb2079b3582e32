"""Read a feed incrementally, processing each statement only once."""

from __future__ import annotations

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.hashes import row_hash
from tablewarden.functions.statements import SEQ
from tablewarden.sources.store import Store

log = logging.getLogger(__name__)


class FeedIncrement(NamedTuple):
    """A batch's new rows and the counters to commit atomically with the resulting writes."""

    rows: DataFrame
    counters: dict[str, int]


def content_digest(*feeds: DataFrame) -> DataFrame:
    """Return a one-row ``content`` hash of the feeds, independent of row order and file layout."""
    hash_dfs = [
        feed.select(row_hash(i, feed.columns).alias("hash"))
        for i, feed in enumerate(feeds)
    ]
    agg_exprs = "count(*), bit_xor(hash), sum(shiftright(hash, 44))"
    hashes = reduce(lambda left, right: left.union(right), hash_dfs)
    return hashes.selectExpr(
        f"left(sha2(concat_ws(':', {agg_exprs}), 256), 16) AS content"
    )


def compute_content_id(*feeds: DataFrame) -> str:
    """Scan the feeds and return their ``content_digest`` as a string."""
    return content_digest(*feeds).first()[0]


def position_counter(reader: str) -> str:
    """Return the name of the counter that stores a reader's high-water mark."""
    return f"last_seq/{reader}"


def filter_new_rows(
    batch: DataFrame, store: Store, reader: str, order_column: str = SEQ
) -> FeedIncrement:
    """Return the rows whose ``order_column`` is above the reader's committed high-water mark.

    Batches must arrive in order. Any row at or below the mark is then a redelivery, so a single
    value detects duplicates however late they arrive. An out-of-order batch is indistinguishable
    from a redelivery, so skipped rows are logged and counted in ``set_aside/<reader>``.
    """
    position_key = position_counter(reader)
    skipped_key = f"set_aside/{reader}"
    high_water_mark = store.counter(position_key)
    is_new = (
        F.lit(True)
        if high_water_mark is None
        else F.isnull(order_column) | (F.col(order_column) > high_water_mark)
    )
    max_seq, skipped_count = batch.agg(
        F.max(F.when(is_new, F.col(order_column))), F.count_if(~is_new)
    ).first()
    counters = {} if max_seq is None else {position_key: max_seq}
    if skipped_count:
        log.warning(
            "%s sets aside %d rows with %s up to %d as repeats.",
            reader,
            skipped_count,
            order_column,
            high_water_mark,
        )
        counters[skipped_key] = (store.counter(skipped_key) or 0) + skipped_count
    return FeedIncrement(batch.filter(is_new), counters)
