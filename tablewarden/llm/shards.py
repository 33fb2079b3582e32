"""Find duplicate byte windows within a shard of pieces using its Burrows-Wheeler transform (BWT).

Each BWT symbol packs several bytes, which makes for fewer and shorter rounds. Identical windows
have their anchor at the same offset, so aligning a piece's symbol boundaries to its anchor splits
them identically. Their full symbols then form a common prefix of sorted suffixes, and their leading
bytes are the last bytes of the BWT symbol for those suffixes.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tablewarden.llm import collection_bwt
from tablewarden.llm.anchors import find_anchor_positions
from tablewarden.llm.collection_bwt import END_MARKER, BwtState

SYMBOL_BYTES = 8


class Shard(NamedTuple):
    """The pieces identified by ``keys``, encoded as symbol strings, and their current BWT state.

    Per string, ``owners`` is the piece index, ``lengths`` its byte length and ``pads`` the number of
    leading padding bytes. ``alphabet`` maps each symbol to its bytes as a big-endian integer.
    """

    keys: np.ndarray
    owners: np.ndarray
    pads: np.ndarray
    lengths: np.ndarray
    alphabet: np.ndarray
    transform: BwtState

    @classmethod
    def of(
        cls, keys: np.ndarray, pieces: Sequence[bytes], counts: np.ndarray, gram: int
    ) -> Shard:
        """Build a shard from distinct pieces, capping their occurrence ``counts`` at two.

        A periodic piece has several anchor positions, and is encoded for each distinct alignment.
        """
        owners, offsets = find_anchor_positions(pieces, gram)
        alignments = np.unique(owners * SYMBOL_BYTES + -offsets % SYMBOL_BYTES).astype(
            np.int32
        )
        alignments = np.repeat(
            alignments, np.minimum(counts, 2)[alignments // SYMBOL_BYTES]
        )
        owners, pads = np.divmod(alignments, SYMBOL_BYTES)
        lengths = np.array([len(piece) for piece in pieces], np.int32)[owners]

        width = symbols_needed(lengths.max())
        padded = b"".join(
            (bytes(pad) + pieces[owner]).ljust(width * SYMBOL_BYTES, b"\0")
            for owner, pad in zip(owners.tolist(), pads.tolist())
        )
        values = (
            np.frombuffer(padded, f">u{SYMBOL_BYTES}")
            .astype(np.uint64)
            .reshape(-1, width)
        )
        has_data = np.arange(width) * SYMBOL_BYTES < (pads + lengths)[:, None]
        alphabet, symbols = np.unique(values[has_data], return_inverse=True)
        strings = np.full(values.shape, END_MARKER, np.min_scalar_type(len(alphabet)))
        strings[has_data] = symbols + 1
        alphabet = np.insert(alphabet, END_MARKER, 0)
        return cls(
            keys, owners, pads, lengths, alphabet, collection_bwt.init_bwt(strings)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        """Deserialize a shard written by ``to_bytes``."""
        buffer = io.BytesIO(data)
        shard_arrays = [np.load(buffer) for _ in cls._fields[:-1]]
        return cls(
            *shard_arrays, BwtState(*[np.load(buffer) for _ in BwtState._fields])
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard as consecutive NumPy arrays."""
        buffer = io.BytesIO()
        for array in (*self[:-1], *self.transform):
            np.save(buffer, array)
        return buffer.getvalue()

    def advanced(self, rounds: int) -> Shard:
        """Return the shard after ``rounds`` more rounds of BWT construction."""
        return self._replace(transform=collection_bwt.advance(self.transform, rounds))

    def repeated_spans(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the piece index, start and end of each run of consecutive duplicate windows."""
        max_length = self.lengths.max()
        ranks = collection_bwt.get_suffix_ranks(
            self.transform, symbols_needed(max_length) + 2
        )
        is_repeated = np.zeros((len(self.keys), max_length - window + 1), bool)
        for head_bytes in range(SYMBOL_BYTES):
            string_ids, starts = self._repeated_windows(ranks, window, head_bytes)
            is_repeated[self.owners[string_ids], starts] = True
        piece_ids, boundaries = np.nonzero(
            np.diff(is_repeated, prepend=False, append=False)
        )
        return piece_ids[::2], boundaries[::2], boundaries[1::2] + window - 1

    def _repeated_windows(
        self, ranks: np.ndarray, window: int, head_bytes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return string ids and starts of duplicate windows ``head_bytes`` before a symbol boundary."""
        _, bwt, lcp, _ = self.transform
        n_symbols, tail_bytes = divmod(window - head_bytes, SYMBOL_BYTES)
        starts = (
            np.arange(ranks.shape[1] - n_symbols) * SYMBOL_BYTES
            - head_bytes
            - self.pads[:, None]
        )
        in_bounds = (starts >= 0) & (starts <= self.lengths[:, None] - window)
        has_neighbour = np.maximum(lcp[:-1], lcp[1:]) >= n_symbols
        string_ids, columns = np.nonzero(
            in_bounds & has_neighbour[ranks[:, : starts.shape[1]]]
        )

        suffixes = ranks[string_ids, columns]
        heads = self.alphabet[bwt[suffixes]] & np.uint64(256**head_bytes - 1)
        tails = self.alphabet[bwt[ranks[string_ids, columns + n_symbols + 1]]]
        tails &= np.uint64(256**SYMBOL_BYTES - 256 ** (SYMBOL_BYTES - tail_bytes))
        window_keys = np.array(
            [heads, tails, np.cumsum(lcp < n_symbols, dtype=np.uint64)[suffixes]]
        )
        order = np.lexsort(window_keys)
        equal_pairs = np.flatnonzero(
            (window_keys[:, order[:-1]] == window_keys[:, order[1:]]).all(axis=0)
        )
        duplicates = order[np.concatenate([equal_pairs, equal_pairs + 1])]
        return (
            string_ids[duplicates],
            starts[string_ids[duplicates], columns[duplicates]],
        )


def symbols_needed(length: int) -> int:
    """Return the most symbols a ``length``-byte piece can span, which is also its BWT round count."""
    return (int(length) - 2) // SYMBOL_BYTES + 2
