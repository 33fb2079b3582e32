"""Split texts into chunks so that identical byte windows are always in chunks with the same anchor.

A window's *anchor* is its minimizer: the minimum hash of its byte n-grams (Roberts et al., 2004).
It depends only on the window's own bytes. Adjacent windows usually share an anchor, and the bytes
that such a run of windows covers form a *chunk*. Every window belongs to exactly one chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tablewarden.llm.batches import group_into_lists, to_utf8_bytes

CHUNKS_SCHEMA = (
    "pieces array<struct<start:int,length:int,anchor:long,periodic:boolean>>"
)

# Sized so that a batch of hashes fits in the CPU cache.
_WINDOW_BATCH_SIZE = 2**15
_MULTIPLIER = 0x9E3779B97F4A7C15


def max_chunk_length(window: int, gram: int) -> int:
    """Return the maximum number of bytes covered by the windows that contain one n-gram."""
    return 2 * window - gram


def cut_pieces(texts: pa.Array, window: int, gram: int) -> list[pa.Array]:
    """Return each text's chunks as ``CHUNKS_SCHEMA``. A text shorter than a window has none.

    Only chunks flagged as ``periodic`` can contain duplicate windows.
    """
    encoded = to_utf8_bytes(texts)
    bounds = np.cumsum([0, *map(len, encoded)])
    changes, anchors, repeats = _scan_anchors(
        b"".join([*encoded, bytes(window + 1)]), window, gram
    )
    splits = np.union1d(changes, bounds)
    text_ids = np.searchsorted(bounds, splits[:-1], side="right") - 1
    stops = np.minimum(splits[1:], bounds[text_ids + 1] - window + 1)

    # Only periodic text keeps an anchor for more windows than one n-gram spans. Split such runs.
    max_windows = window - gram + 1
    counts = -((splits[:-1] - stops) // max_windows).clip(max=0)
    runs = np.repeat(np.arange(len(counts)), counts)
    starts = splits[runs] + max_windows * (
        np.arange(len(runs)) - np.searchsorted(runs, runs)
    )
    fields = {
        "start": (starts - bounds[text_ids[runs]]).astype(np.int32),
        "length": (np.minimum(stops[runs] - starts, max_windows) + window - 1).astype(
            np.int32
        ),
        "anchor": anchors[np.searchsorted(changes, starts, side="right") - 1].view(
            np.int64
        ),
        "periodic": np.logical_or.reduceat(repeats, starts),
    }
    chunks = pa.StructArray.from_arrays([*fields.values()], [*fields])
    return [group_into_lists(chunks, text_ids[runs], len(encoded))]


def find_anchor_positions(
    chunks: Sequence[bytes], gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk index and offset of every n-gram that is its chunk's anchor."""
    lengths = np.array([len(chunk) for chunk in chunks])
    starts = np.cumsum(lengths) - lengths
    hashes = _gram_hashes(b"".join([*chunks, bytes(gram)]), gram)
    gram_bounds = np.column_stack([starts, starts + lengths - gram + 1]).ravel()
    anchors = np.minimum.reduceat(hashes, gram_bounds)[::2]
    positions = np.flatnonzero(hashes[:-1] == np.repeat(anchors, lengths))
    chunk_ids = np.searchsorted(starts, positions, side="right") - 1
    return chunk_ids, positions - starts[chunk_ids]


def _scan_anchors(
    data: bytes, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, and the anchors at those positions.

    The third array flags, for every window except the last, whether its first n-gram recurs as
    the next window's anchor.
    """
    positions, anchors, repeats = [], [], []
    for start in range(0, len(data) - window, _WINDOW_BATCH_SIZE):
        hashes = _gram_hashes(data[start : start + _WINDOW_BATCH_SIZE + window], gram)
        minimizers = _widen_windows(
            hashes, 1, window - gram + 1, lambda a, b, _: np.minimum(a, b)
        )
        changes = _change_indices(minimizers[:-1])
        positions.append(start + changes)
        anchors.append(minimizers[changes])
        repeats.append(hashes[: len(minimizers) - 1] == minimizers[1:])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    changes = _change_indices(anchors)
    return positions[changes], anchors[changes], np.concatenate(repeats)


def _change_indices(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))


def _gram_hashes(data: bytes, gram: int) -> np.ndarray:
    def combine_hashes(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        return left * np.uint64(pow(_MULTIPLIER, width, 2**64)) + right

    width = min(gram, 8)
    words = np.ndarray(len(data) - width + 1, "<u8", data + bytes(8), strides=1)
    mixed = (words & np.uint64(256**width - 1)) * np.uint64(_MULTIPLIER)
    return _widen_windows(mixed ^ mixed >> np.uint64(32), width, gram, combine_hashes)


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` bytes by doubling."""
    while width < target_width:
        shift = min(width, target_width - width)
        values = combine(values[:-shift], values[shift:], width)
        width = width + shift
    return values
