"""Detect and collapse periodic runs (consecutive repeats of a word sequence) in text.

A run with period q contains a block that recurs q words later. For each block of each power-of-two
length, a suffix index finds its occurrences in the adjacent window, and their offsets give the
candidate periods (Kociumaka et al., 2015). Running time is near linear regardless of the periods.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import group_into_lists, with_computed_columns
from tablewarden.llm.columns import null_to_empty
from tablewarden.llm.suffix_index import SuffixIndex

RUN_FIELDS = ("start", "length", "period")

_OUTPUT_FIELDS = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def collapse_runs(
    docs: DataFrame, text: str = "text", min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` columns for each text, without a shuffle.

    Words are split on ASCII whitespace. A run is a maximal periodic span of at least
    ``min_repeats`` periods and ``min_words`` words, reported with its smallest ``period``. Runs
    may overlap or nest, and are sorted by ``start`` (a word index), then by period.
    ``collapsed`` drops every word after a run's first period and joins the remaining words with
    single spaces.

    Null or blank text has no runs and collapses to an empty string. Long texts are not truncated,
    and invalid UTF-8 is read as U+FFFD. Returns one row per input row, including duplicates.
    Existing columns are preserved unless an output column has the same name.
    """
    if min_repeats < 3:
        raise ValueError("A run must have at least three periods.")
    collapse = partial(_collapse_batch, min_repeats=min_repeats, min_words=min_words)
    return with_computed_columns(
        docs, F.make_valid_utf8(null_to_empty(text)), _OUTPUT_FIELDS, collapse
    )


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none exist."""

    def pick_stronger(best: Column, run: Column) -> Column:
        has_higher_ratio = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_ratio, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_stronger)


def find_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return the runs' starts, lengths and periods. ``symbols`` must end with a unique sentinel."""
    index = SuffixIndex(symbols)
    runs_by_level = [np.empty((3, 0), np.int64)]
    for level in range(index.levels - 1):
        min_period, period_limit = (
            _shortest_period(k, min_repeats) for k in (level, level + 1)
        )
        if min_period < period_limit:
            blocks, periods = _find_candidates(index, level, min_period, period_limit)
            starts = blocks - index.common_before(blocks, blocks + periods)
            lengths = (
                blocks + periods + index.common_after(blocks, blocks + periods) - starts
            )
            is_long_enough = lengths >= np.maximum(min_length, min_repeats * periods)
            runs_by_level.append(
                np.array([starts, lengths, periods])[:, is_long_enough]
            )
    # Deduplicate: a run is found once per block, and possibly again at multiples of its period.
    runs = np.hstack(runs_by_level)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _shortest_period(level: int, min_repeats: int) -> int:
    """Return the minimum period that guarantees a block of ``level`` before a run's last period."""
    return -(-(2 ** (level + 1) - 1) // (min_repeats - 1))


def _find_candidates(
    index: SuffixIndex, level: int, min_period: int, period_limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (block, period) pairs with ``min_period <= period < period_limit``.

    The search window is no wider than a block, so its occurrences form an arithmetic progression
    defined by the first two. If there are more, the block itself is periodic with that step. A run
    with a larger period must break that periodicity, then break it again one period later. This
    adds only two more candidates, regardless of the progression's length.
    """
    blocks = index.repeated_blocks(level)
    first = index.next_occurrence(level, blocks, blocks + min_period)
    blocks, first = np.array([blocks, first])[:, first < blocks + period_limit]
    second = index.next_occurrence(level, blocks, first + 1)
    anchor, match, step = np.array([blocks, first, second - first])[
        :, second < blocks + period_limit
    ]

    anchor_end, match_end = (
        pos + index.common_after(pos, pos + step) for pos in (anchor, match)
    )
    anchor_start, match_start = (
        pos - index.common_before(pos, pos + step) for pos in (anchor, match)
    )
    shifts = [
        first - blocks,
        match + step - anchor,
        match_end - anchor_end,
        match_start - anchor_start,
    ]
    blocks = np.concatenate([blocks, anchor, anchor, anchor])
    periods = np.concatenate(shifts)
    in_range = (
        (min_period <= periods)
        & (periods < period_limit)
        & (blocks + periods < index.size)
    )
    return blocks[in_range], periods[in_range]


def _collapse_batch(
    texts: pa.Array, min_repeats: int, min_words: int
) -> list[pa.Array]:
    """Collapse a batch as one sequence, giving each text a disjoint alphabet and end sentinel."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_counts = np.bincount(doc_indices, minlength=len(texts))
    doc_offsets = np.cumsum(word_counts + 1) - word_counts - 1
    word_positions = np.arange(len(words)) + doc_indices

    symbols = np.repeat(np.arange(len(texts)) * (len(words) + 1), word_counts + 1)
    symbols[word_positions] += words.dictionary_encode().indices.to_numpy() + 1
    starts, lengths, periods = find_runs(symbols, min_repeats, min_words)

    start_counts = np.bincount(starts + periods, minlength=len(symbols))
    end_counts = np.bincount(starts + lengths, minlength=len(symbols))
    keep_mask = np.cumsum(start_counts - end_counts)[word_positions] == 0
    remaining_words = group_into_lists(
        words.filter(keep_mask).cast(pa.string()), doc_indices[keep_mask], len(texts)
    )
    run_doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [starts - doc_offsets[run_doc_indices], lengths, periods], RUN_FIELDS
    )
    return [
        pa.array(word_counts),
        group_into_lists(runs, run_doc_indices, len(texts)),
        pc.binary_join(remaining_words, " "),
    ]
