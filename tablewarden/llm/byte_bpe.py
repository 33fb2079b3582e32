"""Byte-level BPE encoding and decoding with the ``tokenizers`` library."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tablewarden.llm.batches import list_offsets, to_utf8_bytes, with_computed_columns

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# A task clears its segment cache once the cached segments exceed this total size.
CACHE_BYTES = 8 * 1024**2
SEGMENTS_PER_CALL = 500

# Byte-level vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHAR = {byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)}
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKEN_FIELDS = "n_tokens long, token_ids array<int>, token_starts array<int>, token_ends array<int>"


def load_tokenizer(ranks_path: str | None = None) -> Tokenizer:
    """Build a tokenizer, without special tokens, from a file of base64 tokens and their ranks.

    The path defaults to ``DEFAULT_RANKS`` in the ``TOKENIZER_DIR`` directory. Texts are split
    by the library's byte-level pattern and get the same ids as with ``tiktoken``. Only the
    calling process reads the file.
    """
    path = Path(ranks_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    entries = (line.split() for line in path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    merge_candidates = (
        _find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get)
    )
    merges = [
        tuple(map(_to_chars, pair)) for pair in merge_candidates if len(pair) == 2
    ]
    vocabulary = {_to_chars(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and token offsets, without a shuffle.

    ``token_starts`` and ``token_ends`` are end-exclusive code point offsets. Tokens that share a
    character each span all of it. Null text is treated as empty and has no tokens; long texts are
    not truncated. Invalid UTF-8 is replaced with U+FFFD. Each input row produces one output row,
    including duplicates. Other columns are preserved unless an added column has the same name.
    """
    return _with_codec(
        docs, F.make_valid_utf8(text), _TOKEN_FIELDS, tokenizer, Codec.encode
    )


def decode(rows: DataFrame, tokenizer: Tokenizer, ids: str = "token_ids") -> DataFrame:
    """Decode an array of token ids, adding ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so a character may span tokens. A truncated
    character becomes U+FFFD in the text, and a null or unknown id becomes U+FFFD in both columns.
    A null array is treated as empty. Rows and other columns are handled as in ``encode``.
    """

    def decode_batch(codec: Codec, batch: pa.Array) -> list[pa.Array]:
        data = codec.decode(batch)
        return [
            data,
            pa.array(
                [text.decode(errors="replace") for text in to_utf8_bytes(data)],
                pa.string(),
            ),
        ]

    fields = "decoded_bytes binary, decoded_text string"
    return _with_codec(rows, F.col(ids), fields, tokenizer, decode_batch)


def round_trip(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Run ``encode`` and decode the ids in the same pass, so that the caller can verify them.

    Also adds ``decoded_bytes`` and ``packed_ids``. The latter holds the ids as little-endian
    unsigned 32-bit integers, the format used in training shards.
    """

    def encode_and_decode(codec: Codec, batch: pa.Array) -> list[pa.Array]:
        counts, ids, *spans = codec.encode(batch)
        packed = _to_binary_array(
            ids.flatten().to_numpy().astype(_TOKEN_ID_DTYPE),
            list_offsets(ids) * _TOKEN_ID_DTYPE.itemsize,
        )
        return [counts, ids, *spans, packed, codec.decode(ids)]

    fields = f"{_TOKEN_FIELDS}, packed_ids binary, decoded_bytes binary"
    return _with_codec(
        docs, F.make_valid_utf8(text), fields, tokenizer, encode_and_decode
    )


class Codec:
    """A tokenizer wrapper that encodes and decodes whole Arrow batches.

    The library has a high per-word cost and words repeat, so texts are split into segments at
    boundaries the pre-tokenizer would also use. Only segments missing from the task's cache are
    tokenized.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        id_to_token = {
            index: _to_bytes(token) for token, index in tokenizer.get_vocab().items()
        }
        self._unknown = max(id_to_token) + 1
        tokens = [
            id_to_token.get(index, "\ufffd".encode())
            for index in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._lengths = np.array([len(token) for token in tokens], np.int32)
        self._segments = self._packed = pa.array([], pa.binary())

    def encode(self, batch: pa.Array) -> list[pa.Array]:
        """Return each text's token count and lists of token ids, start offsets and end offsets."""
        texts = to_utf8_bytes(batch)
        data = np.frombuffer(b"".join(texts), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        packed = self._packed_ids(
            _to_binary_array(data, _find_safe_split_points(data, bounds))
        )
        ids = _get_value_bytes(packed).view(_TOKEN_ID_DTYPE).astype(np.int32)

        lengths = self._lengths[ids]
        byte_ends = np.cumsum(lengths)
        offsets = np.searchsorted(byte_ends, bounds, side="right").astype(np.int32)
        char_offsets = np.cumsum(np.append(False, data & 0xC0 != 0x80), dtype=np.int32)
        text_starts = np.repeat(char_offsets[bounds[:-1]], np.diff(offsets))
        starts = char_offsets[byte_ends - lengths + 1] - 1 - text_starts
        ends = char_offsets[byte_ends] - text_starts
        lists = [
            pa.ListArray.from_arrays(offsets, values) for values in (ids, starts, ends)
        ]
        return [pa.array(np.diff(offsets), pa.int64()), *lists]

    def decode(self, batch: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = batch.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._unknown), ids, np.int32(self._unknown))
        byte_ends = np.cumsum(np.append(0, self._lengths[ids]))
        return _to_binary_array(
            _get_value_bytes(self._tokens.take(ids)), byte_ends[list_offsets(batch)]
        )

    def _packed_ids(self, segments: pa.Array) -> pa.Array:
        """Return each segment's ids. Dictionary encoding puts cached segments before new ones."""
        num_cached = len(self._segments) if self._segments.nbytes <= CACHE_BYTES else 0
        dict_encoded = pa.concat_arrays(
            [self._segments[:num_cached], segments]
        ).dictionary_encode()
        self._segments = dict_encoded.dictionary
        starts = range(num_cached, len(self._segments), SEGMENTS_PER_CALL)
        new_ids = [
            self._tokenize(self._segments.slice(i, SEGMENTS_PER_CALL)) for i in starts
        ]
        self._packed = pa.concat_arrays([self._packed[:num_cached], *new_ids])
        return self._packed.take(dict_encoded.indices[num_cached:])

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        texts = segments.to_pylist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [list(map(bytes.decode, texts))],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, _TOKEN_ID_DTYPE)
        bounds = np.cumsum([0, *map(len, texts)])
        offsets = np.searchsorted(np.cumsum(self._lengths[ids]), bounds, side="right")
        return _to_binary_array(ids, offsets * _TOKEN_ID_DTYPE.itemsize)


def _with_codec(
    rows: DataFrame,
    source: Column,
    fields: str,
    tokenizer: Tokenizer,
    batch_fn: Callable[[Codec, pa.Array], Sequence[pa.Array]],
) -> DataFrame:
    tokenizer_broadcast, codec = (
        rows.sparkSession.sparkContext.broadcast(tokenizer.to_str()),
        None,
    )

    def process_batch(batch: pa.Array) -> Sequence[pa.Array]:
        nonlocal codec
        if codec is None:
            # Disable tokenizer threads, since Spark already runs a task on every core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            codec = Codec(Tokenizer.from_str(tokenizer_broadcast.value))
        pa.default_memory_pool().release_unused()
        return batch_fn(codec, batch)

    return with_computed_columns(rows, source, fields, process_batch)


def _find_safe_split_points(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces adjacent to a visible ASCII character.

    The pre-tokenizer pattern always starts a match at such a space, regardless of context.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_split[bounds] = True
    return np.flatnonzero(is_split)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _get_value_bytes(values: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(values.buffers()[2], np.uint8, values.total_values_length)


def _to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _to_bytes(token: str) -> bytes:
    return token.translate(_CHAR_TO_BYTE).encode("latin-1")


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge a token's bytes by rank until two parts remain or no merge applies."""
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        pairs = [left + right for left, right in pairwise(parts)]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [pairs[index]]
    return parts
