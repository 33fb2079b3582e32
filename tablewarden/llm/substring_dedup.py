"""Exact substring deduplication: remove repeated passages from a corpus using suffix sorting.

A single Burrows-Wheeler transform (BWT) of the corpus would need one round per byte of its longest
text, and each round would move all the data. Instead, texts are split into short chunks such that
identical windows always share an anchor (see ``anchors``). Chunks whose anchor occurs more than
once are partitioned into shards by anchor. Each shard builds the BWT and longest common prefixes
of its chunks, column by column, and uses them to find repeated windows. Partial transforms are
checkpointed between passes to files in the shared directory, using sequential I/O. No sampling or
approximation is involved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.anchors import CHUNKS_SCHEMA, cut_pieces, max_chunk_length
from tablewarden.llm.batches import group_into_lists, iter_rows, with_computed_columns
from tablewarden.llm.columns import bind, null_to_empty, total, with_lookup_columns
from tablewarden.llm.shards import SYMBOL_BYTES, Shard, symbols_needed
from tablewarden.llm.sparse_join import join_sparse
from tablewarden.operators.relational import lookup, semi_join, anti_join, union_all
from tablewarden.plans.staging import LoopState, stage, stage_result

_TEXT_HASH_COLUMNS = ["text_high", "text_low"]
_CHUNK_HASH_COLUMNS = ["piece_high", "piece_low"]
_SPANS_SCHEMA = (
    "piece_high long, piece_low long, spans array<struct<start:long,end:long>>"
)
_ROW_GROUP_BYTES = 8 * 1024**2


class _SearchConfig(NamedTuple):
    window: int
    grams: Sequence[int]
    shard_pieces: int
    rounds_per_pass: int


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = 200,
    shard_pieces: int = 1024,
    rounds_per_pass: int = 16,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All of
    them are removed, including the first. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal byte ranges ``[start, end)``), ``kept_bytes`` and ``kept_text``, in which the remainder
    of a split character is replaced with U+FFFD.

    A task holds at most ``2 * shard_pieces`` chunks at a time and checkpoints their transform
    every ``rounds_per_pass`` columns. Neither setting affects the result.

    Null text is treated as empty, and long texts are not truncated. Ids are only used to
    distribute the work and may be null or duplicated. Each input row produces one output row;
    duplicate rows count as repeats of each other. Other columns are preserved unless an added
    column overwrites them. Empty input returns no rows.
    """
    if min_bytes < 2 * SYMBOL_BYTES or min(shard_pieces, rounds_per_pass) < 1:
        raise ValueError(
            f"min_bytes must be at least {2 * SYMBOL_BYTES}, and other sizes 1."
        )
    search = _SearchConfig(
        min_bytes,
        (min_bytes // 4, 3 * min_bytes // 4, min_bytes),
        shard_pieces,
        rounds_per_pass,
    )
    join_keys = dict(
        zip(
            _TEXT_HASH_COLUMNS, [F.xxhash64(id_column), F.xxhash64(null_to_empty(text))]
        )
    )
    texts = docs.select(
        *[key.alias(name) for name, key in join_keys.items()],
        null_to_empty(text).cast("binary").alias("data"),
        F.lit(1).alias("copies"),
    )
    repeated_spans = stage_result(
        docs.sparkSession, partial(_find_repeated_spans, texts, search)
    )

    data = null_to_empty(F.col("_row")[text]).cast("binary")
    spans = F.coalesce("spans", F.array())
    segments = bind(data, lambda text_bytes: _segments_outside_spans(text_bytes, spans))
    new_columns = {
        "n_bytes": F.length(data).cast("long"),
        "n_removed": total(spans, lambda span: span["end"] - span["start"]),
        "removed_spans": spans,
        "kept_bytes": F.array_join(segments, "").cast("binary"),
        "kept_text": F.array_join(
            F.transform(segments, lambda segment: F.make_valid_utf8(segment)), ""
        ),
    }
    return with_lookup_columns(
        docs, join_keys, repeated_spans, new_columns, like=repeated_spans, sparse=True
    )


def _find_repeated_spans(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the merged ``spans`` of each text that contains repeats.

    A skewed anchor with too many distinct chunks, e.g. from a boilerplate line, isn't sent to a
    single shard. Its chunks are searched recursively as texts, using a longer n-gram to separate
    them. An n-gram as long as the window leaves one distinct chunk per anchor.
    """
    candidates = stage_result(
        texts.sparkSession, partial(_extract_candidate_chunks, texts, search)
    )
    chunk_counts = (
        candidates.select("anchor", *_CHUNK_HASH_COLUMNS)
        .distinct()
        .groupBy("anchor")
        .count()
    )
    skewed_anchors = stage(chunk_counts.filter(F.col("count") > search.shard_pieces))
    unskewed_chunks, chunk_spans = candidates, []
    if search.grams[1:] and not skewed_anchors.isEmpty():
        unskewed_chunks = anti_join(candidates, skewed_anchors, "anchor", unique=True)
        skewed_chunks = _deduplicate_chunks(
            semi_join(candidates, skewed_anchors, "anchor", unique=True)
        )
        skewed_chunks = stage(
            skewed_chunks.withColumnsRenamed(
                dict(zip(_CHUNK_HASH_COLUMNS, _TEXT_HASH_COLUMNS))
            )
        )
        skewed_spans = _find_repeated_spans(
            skewed_chunks, search._replace(grams=search.grams[1:])
        )
        chunk_spans.append(
            skewed_spans.withColumnsRenamed(
                dict(zip(_TEXT_HASH_COLUMNS, _CHUNK_HASH_COLUMNS))
            )
        )
    chunk_spans.append(_search_shards(_deduplicate_chunks(unskewed_chunks), search))

    offsets = candidates.select(
        *_TEXT_HASH_COLUMNS, *_CHUNK_HASH_COLUMNS, F.col("start").alias("offset")
    )
    spans = lookup(offsets, stage(union_all(chunk_spans)), _CHUNK_HASH_COLUMNS, "inner")
    spans = spans.select(*_TEXT_HASH_COLUMNS, "offset", F.inline("spans"))
    bounds = [
        F.expr(f"sort_array(collect_list(offset + {bound}))")
        for bound in ("start", "end")
    ]
    return spans.groupBy(_TEXT_HASH_COLUMNS).agg(
        bind(F.arrays_zip(*bounds), _merge_spans).alias("spans")
    )


def _extract_candidate_chunks(texts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Extract the chunks that may contain a repeat. For the rest, only positions are shuffled."""

    def find_candidate_positions() -> DataFrame:
        split_chunks = partial(cut_pieces, window=search.window, gram=search.grams[0])
        positions = with_computed_columns(texts, "data", CHUNKS_SCHEMA, split_chunks)
        positions = stage(
            positions.select(*_TEXT_HASH_COLUMNS, "copies", F.inline("pieces"))
        )
        anchor_counts = positions.groupBy("anchor").agg(
            F.expr("sum(copies + int(periodic)) AS uses")
        )
        repeated_anchors = stage(anchor_counts.filter("uses > 1").select("anchor"))
        positions = semi_join(positions, repeated_anchors, "anchor", unique=True)
        position = F.struct("start", "length", "anchor")
        return positions.groupBy(_TEXT_HASH_COLUMNS).agg(
            F.sort_array(F.collect_set(position)).alias("places")
        )

    def extract_chunk(data: Column, position: Column) -> Column:
        return position.withField(
            "data", data.substr(position["start"] + 1, position["length"])
        )

    candidate_positions = stage_result(texts.sparkSession, find_candidate_positions)
    chunks = bind(
        F.col("data"), lambda data: F.transform("places", partial(extract_chunk, data))
    )
    candidates = join_sparse(
        texts,
        candidate_positions,
        _TEXT_HASH_COLUMNS,
        "inner",
        like=candidate_positions,
    )
    candidates = candidates.select(*_TEXT_HASH_COLUMNS, "copies", F.inline(chunks))
    return candidates.withColumns(
        {key: F.xxhash64(F.lit(key), "data") for key in _CHUNK_HASH_COLUMNS}
    )


def _deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("anchor", *_CHUNK_HASH_COLUMNS, "data").agg(
        F.sum("copies").alias("copies")
    )


def _search_shards(chunks: DataFrame, search: _SearchConfig) -> DataFrame:
    """Return the ``spans`` of repeated windows for each distinct chunk that has any."""
    window = search.window
    gram = search.grams[0]
    rounds = search.rounds_per_pass
    rows = chunks.repartition("anchor").sortWithinPartitions(
        "anchor", *_CHUNK_HASH_COLUMNS
    )
    read_shards = partial(_build_shards, gram=gram, size=search.shard_pieces)
    loop_state = LoopState(_ROW_GROUP_BYTES)
    for _ in range((symbols_needed(max_chunk_length(window, gram)) - 1) // rounds):
        rows = rows.mapInArrow(
            lambda batches: _advance_and_serialize_shards(read_shards(batches), rounds),
            "shard binary",
        )
        rows, read_shards = loop_state.advance(rows), _deserialize_shards
    return rows.mapInArrow(
        lambda batches: _finalize_shards(read_shards(batches), rounds, window),
        _SPANS_SCHEMA,
    )


def _build_shards(
    batches: Iterable[pa.RecordBatch], gram: int, size: int
) -> Iterator[Shard]:
    """Group chunks, already sorted by anchor, into shards. An anchor never spans two shards."""

    def build_shard(rows: list[tuple]) -> Shard:
        _, hash_high, hash_low, data, copies = zip(*rows)
        return Shard.of(
            np.column_stack([hash_high, hash_low]), data, np.array(copies), gram
        )

    buffer = []
    for _, rows in groupby(iter_rows(batches), key=itemgetter(0)):
        buffer += rows
        if len(buffer) >= size:
            yield build_shard(buffer)
            buffer = []
    if buffer:
        yield build_shard(buffer)


def _deserialize_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[Shard]:
    return (Shard.from_bytes(payload) for (payload,) in iter_rows(batches))


def _advance_and_serialize_shards(
    shards: Iterable[Shard], rounds: int
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"shard": [shard.advanced(rounds).to_bytes()]})
        for shard in shards
    )


def _finalize_shards(
    shards: Iterable[Shard], rounds: int, window: int
) -> Iterator[pa.RecordBatch]:
    for shard in shards:
        chunk_indices, starts, ends = shard.advanced(rounds).repeated_spans(window)
        unique_chunks, chunk_indices = np.unique(chunk_indices, return_inverse=True)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        columns = [
            *shard.keys[unique_chunks].T,
            group_into_lists(spans, chunk_indices, len(unique_chunks)),
        ]
        yield pa.record_batch(columns, [*_CHUNK_HASH_COLUMNS, "spans"])


def _merge_spans(bounds: Column) -> Column:
    """Merge adjacent or overlapping spans, given their starts and ends sorted separately and zipped."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["1"] < right["0"], F.lit(True))

    start_pairs = F.filter(
        bounds, lambda pair, index: has_gap(F.get(bounds, index - 1), pair)
    )
    end_pairs = F.filter(
        bounds, lambda pair, index: has_gap(pair, F.get(bounds, index + 1))
    )
    return F.arrays_zip(start_pairs["0"].alias("start"), end_pairs["1"].alias("end"))


def _segments_outside_spans(data: Column, spans: Column) -> Column:
    """Return the segments not covered by ``spans``. Casting to string preserves their bytes."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: data.substr(start + 1, end - start).cast("string"),
    )
