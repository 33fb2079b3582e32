"""Test periodic run detection against a brute-force search. The repetitive texts are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.llm import queries
from tablewarden.llm.periodic_runs import collapse_runs, find_runs
from tablewarden.llm.suffix_index import NOT_FOUND, WaveletTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    assert_no_shuffle,
    collect_sorted_by_id,
    read_rows,
    create_df,
    create_text_df,
    with_conflicting_columns,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)


def reference_runs(
    words: Sequence, min_repeats: int = 4, min_length: int = 6
) -> list[tuple]:
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = symbols[period:] == symbols[:-period]
        boundaries = np.flatnonzero(
            np.diff(matches, prepend=False, append=False)
        ).tolist()
        for start, stop in zip(boundaries[::2], boundaries[1::2]):
            if (length := stop + period - start) >= max(
                min_length, min_repeats * period
            ):
                min_periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()), key=lambda r: r[::2]
    )


def reference_report(words: Sequence[str]) -> tuple:
    runs = reference_runs(words)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed = " ".join(word for i, word in enumerate(words) if i not in dropped)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (*top_run, 1000 * top_run[1] // top_run[2]) if runs else (None,) * 4
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed)
    ]
    return len(runs), *top_run_stats, *digests


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate a repetitive sequence whose repeating units are themselves periodic."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = [
        symbol
        for _ in range(rng.randint(1, 2))
        for symbol in generate_nested_repeats(rng, depth - 1)
    ]
    repeated = (unit * 12)[: int(len(unit) * rng.uniform(2.5, 12 / depth))]
    return repeated[rng.randrange(len(unit)) :] + rng.choices(
        range(3), k=rng.randint(0, 1)
    )


@HYPOTHESIS_SETTINGS
@given(
    st.permutations(range(16)),
    st.integers(0, 16),
    st.integers(0, 16),
    st.integers(0, 40),
)
def test_wavelet_tree_finds_the_range_successor(values, bound_a, bound_b, min_value):
    low, high = sorted([bound_a, bound_b])
    result = WaveletTree(np.array(values)).successor(
        *np.array([[low], [high], [min_value]])
    )
    assert result[0] == min(
        (v for v in values[low:high] if v >= min_value), default=NOT_FOUND
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(3, 6), st.integers(1, 8))
def test_binary_sequence_runs_match_reference(symbols, min_repeats, min_length):
    result = find_runs(np.array([*symbols, 2]), min_repeats, min_length)
    assert [*map(tuple, result.T.tolist())] == reference_runs(
        symbols, min_repeats, min_length
    )


@pytest.mark.parametrize("min_repeats", [3, 4, 7])
def test_nested_runs_match_reference(min_repeats):
    rng = random.Random(min_repeats)
    for _ in range(150):
        symbols = generate_nested_repeats(rng, rng.randint(1, 3))
        result = find_runs(np.array([*symbols, 3]), min_repeats, 6)
        assert [*map(tuple, result.T.tolist())] == reference_runs(symbols, min_repeats)


def test_finds_period_deep_inside_arithmetic_progression():
    for n_ones in range(20, 70):
        symbols = ([1] * n_ones + [0]) * 4
        assert [0, len(symbols), n_ones + 1] in find_runs(
            np.array([*symbols, 2]), 4, 6
        ).T.tolist()


def test_runs_do_not_cross_document_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "a a a",
        "a a a",
        "x y " * 4,
        " x\ty\n" * 4 + "z " * 8 + "w " * 8,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        " ".join("aé🏠"[symbol] for symbol in generate_nested_repeats(rng, 2))
        for _ in range(40)
    ]
    expected = [
        (n, *reference_report(WORD.findall(text or ""))) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_by_id(
            queries.build_periodic_run_report(create_text_df(spark, texts))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    passage = " ".join(map(str, range(20_000)))
    docs = [
        (None, None),
        (1, "go " * 6),
        (1, "go " * 6),
        (2, f"{passage} " * 5 + "end"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", docs), "runs", "collapsed"
    )
    result = collapse_runs(docs)
    assert collect_sorted_by_id(
        result.select("doc_id", "n_words", "runs", "collapsed")
    ) == [
        (1, 6, [(0, 6, 1)], "go"),
        (1, 6, [(0, 6, 1)], "go"),
        (2, 100_001, [(0, 100_000, 20_000)], f"{passage} end"),
        (None, 0, [], ""),
    ]
    assert collapse_runs(docs.filter("doc_id IS NULL")).first().collapsed == ""
    assert collapse_runs(docs.limit(0)).isEmpty()
    assert_no_shuffle(result)


def test_report_matches_reference_on_sample_documents(spark, sample_dir):
    docs = read_rows(sample_dir, "documents")
    expected = [
        (doc["doc_id"], *reference_report(WORD.findall(doc["text"]))) for doc in docs
    ]
    result = queries.build_periodic_run_report(
        queries.read_table(spark, sample_dir, "documents")
    )
    assert collect_sorted_by_id(result) == sorted(expected)
