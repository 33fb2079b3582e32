"""Tests for byte-level BPE: parity with tiktoken ids and tokenizer offsets, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm import byte_bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_shuffle,
    collect_sorted_by_id,
    prose,
    read_rows,
    create_df,
    create_text_df,
    with_conflicting_columns,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [*"  \n\t\xa0\x85\x1ca's1é中🏠.", "the"]


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        path.name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    return load_tiktoken_encoding(
        Path(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANKS)
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return byte_bpe.load_tokenizer()


@pytest.fixture(scope="module")
def codec(tokenizer):
    return byte_bpe.Codec(tokenizer)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=4
    )
)
def test_segmentation_preserves_ids_and_offsets(codec, tokenizer, expected, texts):
    _, ids, starts, ends = (
        part.to_pylist() for part in codec.encode(pa.array(texts, pa.string()))
    )
    assert ids == [expected(text) for text in texts]
    assert [[*zip(*offsets)] for offsets in zip(starts, ends)] == [
        tokenizer.encode(text).offsets for text in texts
    ]


def test_encoding_matches_tiktoken_across_unicode_planes(codec, expected):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x32000, 7),
        0x10FFFF,
    ]
    text = "".join(
        f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points
    )
    assert codec.encode(pa.array([text]))[1].to_pylist() == [expected(text)]


def test_custom_rank_file_with_cache_overflow(monkeypatch):
    monkeypatch.setattr(byte_bpe, "CACHE_BYTES", 50)
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.Codec(byte_bpe.load_tokenizer(str(path)))
    reference = load_tiktoken_encoding(path)
    for text in [
        prose(random.Random(1), 200, language) for language in ("dd", "bb", "dd")
    ]:
        assert codec.encode(pa.array([text]))[1].to_pylist() == [
            reference.encode_ordinary(text)
        ]


def test_edge_case_texts_round_trip_exactly(spark, tokenizer, expected):
    long_texts = [prose(random.Random(2), 400_000), "x" * 20_000, " " * 5000]
    texts = [*EDGE_CASE_TEXTS, "one", "<|endoftext|>", *long_texts]
    docs = with_conflicting_columns(
        create_text_df(spark, texts), "token_ids", "decoded_text"
    )
    result_df = byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer)
    columns = ["doc_id", "n_tokens", "token_ids", "decoded_text"]
    for row, text in zip(
        result_df.select(columns).toArrow().to_pylist(), texts, strict=True
    ):
        ids = expected(text or "")
        assert [row[name] for name in columns[1:]] == [len(ids), ids, text or ""]
    assert byte_bpe.round_trip(docs.limit(0), tokenizer).isEmpty()
    assert (
        byte_bpe.round_trip(create_text_df(spark, [None]), tokenizer).first().packed_ids
        == b""
    )
    assert_no_shuffle(result_df)


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, tokenizer, expected
):
    emoji_ids = expected("🏠")
    id_lists = [emoji_ids, emoji_ids[:-1], [64, 60_000, None, -1], None, []]
    df = create_df(spark, "doc_id long, token_ids array<int>", enumerate(id_lists))
    actual = collect_sorted_by_id(byte_bpe.decode(df, tokenizer))
    assert [row.decoded_text for row in actual] == ["🏠", "�", "a���", "", ""]
    assert actual[1].decoded_bytes == "🏠".encode()[:-1]


def test_sample_digests_match_reference(spark, sample_dir, expected):
    actual = {
        row[0]: row[1:] for row in queries.document_tokens(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        ids = expected(doc["text"])
        contents = struct.pack(f"<{len(ids)}I", *ids), doc["text"].encode()
        digests = [hashlib.sha256(content).hexdigest() for content in contents]
        assert actual[doc["doc_id"]] == (len(ids), *digests)
