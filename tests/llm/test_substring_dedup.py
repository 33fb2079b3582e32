"""Test substring deduplication against brute-force window counts. The texts are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewarden.llm import collection_bwt, queries, sparse_join
from tablewarden.llm.anchors import cut_pieces, max_chunk_length
from tablewarden.llm.shards import Shard
from tablewarden.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    read_rows,
    create_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
TEXT_FRAGMENTS = [
    b"\0",
    b"\xff" * 9,
    b"ab" * 6,
    b"abc" * 7,
    b"the quick brown fox",
    b" jumps",
    b"x",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map(b"".join), max_size=6
)


def sliding_windows(text: bytes, window: int) -> list[bytes]:
    return [text[start : start + window] for start in range(len(text) - window + 1)]


def reference_dedup(texts: Sequence[bytes], window: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and kept bytes."""
    counts = Counter(w for text in texts for w in sliding_windows(text, window))
    results = []
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start, substring in enumerate(sliding_windows(text, window)):
            if counts[substring] > 1:
                removed_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append((list(zip(boundaries[::2], boundaries[1::2])), kept_bytes))
    return results


def extract_anchored_chunks(
    texts: Sequence[bytes], window: int, gram: int
) -> list[list[tuple[int, bytes]]]:
    (chunk_spans,) = cut_pieces(pa.array(texts, pa.binary()), window, gram)
    return [
        [
            (chunk["anchor"], text[chunk["start"] :][: chunk["length"]])
            for chunk in chunks
        ]
        for text, chunks in zip(texts, chunk_spans.to_pylist())
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=8), min_size=1, max_size=6
    )
)
def test_bwt_matches_naive_suffix_sort_after_each_round(strings):
    padded = np.array(
        [string + [0] * (8 - len(string)) for string in strings], np.uint8
    )
    transform = collection_bwt.init_bwt(padded)
    for offset in reversed(range(8)):
        transform = collection_bwt.advance(transform, 1)
        suffixes = sorted(
            (string[start:], string_id, string[start - 1] if start > offset else 0)
            for string_id, string in enumerate(strings)
            for start in range(min(offset, len(string)), len(string) + 1)
        )
        lcp = [
            len(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ]
        assert transform.bwt.tolist() == [prev_symbol for _, _, prev_symbol in suffixes]
        assert transform.lcp.tolist() == [0, *lcp, 0]
    decoded = transform.bwt[
        collection_bwt.get_suffix_ranks(transform, 9)[:, 1:]
    ].tolist()
    assert [row[: len(string)] for row, string in zip(decoded, strings)] == strings


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.sampled_from([1, 5, 15, 20]))
def test_each_window_is_in_one_chunk_and_duplicates_share_an_anchor(texts, gram):
    anchors = {}
    for text, chunks in zip(texts, extract_anchored_chunks(texts, 20, gram)):
        result = [
            (window, anchor)
            for anchor, data in chunks
            for window in sliding_windows(data, 20)
        ]
        assert [window for window, _ in result] == sliding_windows(text, 20)
        assert all(
            anchors.setdefault(window, anchor) == anchor for window, anchor in result
        )
        assert all(len(data) <= max_chunk_length(20, gram) for _, data in chunks)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.sampled_from([1, 5, 15]))
def test_chunk_with_duplicate_windows_is_flagged_periodic(texts, gram):
    (chunk_spans,) = cut_pieces(pa.array(texts, pa.binary()), 20, gram)
    for text, chunks in zip(texts, chunk_spans.to_pylist()):
        for chunk in chunks:
            windows = sliding_windows(text[chunk["start"] :][: chunk["length"]], 20)
            assert chunk["periodic"] or len(set(windows)) == len(windows)


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(16, 25), st.sampled_from([4, 12, 16]))
def test_shard_finds_duplicate_windows_in_its_chunks(texts, window, gram):
    chunk_counts = Counter(
        data
        for chunks in extract_anchored_chunks(texts, window, gram)
        for _, data in chunks
    )
    if not chunk_counts:
        return
    shard = Shard.of(
        np.arange(len(chunk_counts)),
        [*chunk_counts],
        np.array([*chunk_counts.values()]),
        gram,
    )
    shard = Shard.from_bytes(shard.advanced(2).to_bytes()).advanced(100)
    result = {
        (chunk_id, offset)
        for chunk_id, start, end in zip(*shard.repeated_spans(window))
        for offset in range(start, end - window + 1)
    }
    window_counts = Counter(
        w for data in chunk_counts.elements() for w in sliding_windows(data, window)
    )
    assert result == {
        (chunk_id, offset)
        for chunk_id, data in enumerate(chunk_counts)
        for offset, w in enumerate(sliding_windows(data, window))
        if window_counts[w] > 1
    }


def test_skewed_anchors_are_reprocessed_without_missing_duplicates(spark, no_broadcast):
    rng = random.Random(1)
    passage, line = prose(rng, 30), "a common line"
    texts = [
        prose(rng, 8) + rng.choice([passage, line, ""]) + prose(rng, 8)
        for _ in range(200)
    ]
    texts = [
        text.encode()
        for text in [*texts, *[prose(rng, 20)] * 100, "ab" * 300, "z" * 40]
    ]
    texts += [b"Caf\xe9 \xff\0 " * 3 + passage[:50].encode()]
    docs = create_df(spark, "doc_id long, text binary", enumerate(texts))
    docs = docs.withColumn("text", F.col("text").cast("string"))
    deduplicated = remove_repeats(docs, min_bytes=40, shard_pieces=8, rounds_per_pass=4)
    results = [
        (row.removed_spans, row.kept_bytes)
        for row in collect_sorted_by_id(deduplicated.drop("text"))
    ]
    assert results == reference_dedup(texts, 40)


def test_handles_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(sparse_join, "MAX_FILTER_BLOCKS", 0)
    rng = random.Random(2)
    long_text = prose(rng, 60_000)
    duplicate = prose(rng, 60)
    shared = prose(rng, 60)[:200]
    texts = [
        *EDGE_CASE_TEXTS,
        long_text + long_text[5000:9000],
        duplicate,
        duplicate,
        f"é{shared}ü",
        f"è{shared}ö",
    ]
    texts += [
        f"1{shared[::-1][:199]}2",
        f"3{shared[::-1][:199]}4",
        "x" * 200,
        "y" * 201,
    ]
    docs = create_df(
        spark, "doc_id long, text string", [(None, text) for text in texts]
    )
    docs = with_conflicting_columns(docs, "data", "spans", "text_high", "n_removed")
    result = remove_repeats(docs).select("text", "n_removed", "kept_bytes", "kept_text")
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (
            text,
            len(raw_bytes) - len(kept_bytes),
            kept_bytes,
            kept_bytes.decode(errors="replace"),
        )
        for text, raw_bytes, (_, kept_bytes) in zip(
            texts, encoded_texts, reference_dedup(encoded_texts, 200)
        )
    ]
    assert_same_rows(result, expected)
    assert remove_repeats(docs.limit(0)).isEmpty()


def test_dedup_matches_reference_on_sample_documents(spark, sample_dir):
    docs = sorted(
        (d["doc_id"], d["text"].encode()) for d in read_rows(sample_dir, "documents")
    )
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            docs, reference_dedup([d[1] for d in docs], 200)
        )
    ]
    assert collect_sorted_by_id(queries.document_repeats(spark, sample_dir)) == expected
