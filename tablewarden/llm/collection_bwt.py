"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of many strings.

The strings are the rows of a matrix, whose columns are processed from right to left. Each round
inserts one symbol per string, adding the string's next longer suffix at its sorted position (Bauer,
Cox and Rosone, 2013; Cox et al., 2016). Suffixes are never compared directly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Sentinel that sorts before every symbol and never matches, not even another end marker.
END_MARKER = 0


class BwtState(NamedTuple):
    """Construction state: the sorted suffixes so far (empty ones first) and the remaining columns.

    ``bwt`` holds the symbol preceding each suffix, or ``END_MARKER`` if it is pending or absent.
    ``lcp`` holds each suffix's common prefix length with its predecessor, plus a trailing 0.
    ``longest`` is the rank of each string's longest suffix, and ``columns[n]`` its nth symbol.
    """

    columns: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray
    longest: np.ndarray


def init_bwt(strings: np.ndarray) -> BwtState:
    """Initialize the state with one empty suffix per row. Rows must be ``END_MARKER``-padded."""
    num_strings, width = strings.shape
    return BwtState(
        columns=strings.T,
        bwt=np.full(num_strings, END_MARKER, strings.dtype),
        lcp=np.zeros(num_strings + 1, np.min_scalar_type(width)),
        longest=np.arange(num_strings, dtype=np.int32),
    )


def advance(state: BwtState, rounds: int) -> BwtState:
    """Insert up to ``rounds`` of the remaining columns."""
    for _ in range(min(rounds, len(state.columns))):
        state = _insert_column(*state)
    return state


def get_suffix_ranks(state: BwtState, width: int) -> np.ndarray:
    """Invert a completed BWT to get the ranks of each string's first ``width`` suffixes.

    ``bwt`` at the rank of a string's nth suffix is the symbol preceding that suffix. Ranks past
    the empty suffix are undefined.
    """
    next_suffix = np.argsort(state.bwt, kind="stable")
    ranks = [state.longest]
    while len(ranks) < width:
        ranks.append(next_suffix[ranks[-1]])
    return np.column_stack(ranks)


def _insert_column(
    columns: np.ndarray, bwt: np.ndarray, lcp: np.ndarray, longest: np.ndarray
) -> BwtState:
    active_rows = np.flatnonzero(columns[-1])
    active_rows = active_rows[np.argsort(longest[active_rows])]
    sources = longest[active_rows]
    symbols = columns[-1, active_rows]
    bwt, is_source = bwt.copy(), np.zeros(len(bwt), bool)
    bwt[sources], is_source[sources] = symbols, True

    # LF mapping: suffixes with the same first symbol are ordered by their remainders, so a
    # symbol's rank in a stable sort of the BWT gives the position of the suffix that it starts.
    order = np.argsort(bwt, kind="stable")
    ranks = np.flatnonzero(is_source.take(order))
    ranks = ranks[np.argsort(order[ranks])]
    positions = ranks + len(active_rows)

    # The LCP of adjacent suffixes with the same first symbol is 1 + the LCP of their remainders.
    neighbours = order.take([ranks - 1, ranks + 1], mode="clip")
    neighbours = np.where(bwt[neighbours] == symbols, neighbours, sources)
    range_bounds = np.column_stack([neighbours[0], sources, neighbours[1]]).ravel() + 1
    remainder_lcp = np.minimum.reduceat(lcp, range_bounds).reshape(-1, 3)[:, :2].T
    neighbour_lcp = (remainder_lcp + 1) * (neighbours != sources)

    is_existing = np.ones(len(lcp) + len(active_rows), bool)
    is_existing[positions] = False
    next_state = BwtState(
        columns[:-1],
        np.zeros(len(is_existing) - 1, bwt.dtype),
        np.zeros(len(is_existing), lcp.dtype),
        longest.copy(),
    )
    next_state.bwt[is_existing[:-1]], next_state.lcp[is_existing] = bwt, lcp
    next_state.lcp[positions], next_state.lcp[positions + 1] = neighbour_lcp
    next_state.longest[active_rows] = positions
    return next_state
