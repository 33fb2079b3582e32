"""Test mix targets against iterative reallocation, and samples against inclusion probabilities."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict
from itertools import cycle

import pytest
import xxhash

from tablewarden.llm import queries
from tablewarden.llm.mixing import apply_mix, plan_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD,
    assert_no_shuffle,
    read_rows,
    create_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows, collect_as_dict

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def reference_target_sizes(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(targets.values())
        quotas = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name, quota in quotas.items() if quota > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | quotas
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_mix_meets_its_targets(spark, data_dir: str) -> None:
    docs = read_rows(data_dir, "documents")
    sizes = Counter()
    rows_by_source = defaultdict(list)
    word_counts = {doc["doc_id"]: len(WORD.findall(doc["text"] or "")) for doc in docs}
    for doc in docs:
        sizes[doc["source"]] += word_counts[doc["doc_id"]]
    for row in queries.source_mix(spark, data_dir).collect():
        rows_by_source[row.source].append(row)
    assert {
        row.doc_id: row.size for rows in rows_by_source.values() for row in rows
    } == word_counts
    for source, target in reference_target_sizes(sizes).items():
        rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(target) for row in rows)
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_mix_meets_targets_on_sample_data(spark, sample_dir):
    assert_mix_meets_its_targets(spark, sample_dir)


def test_mix_meets_targets_with_skewed_null_and_empty_sources(
    spark, tmp_path, no_broadcast
):
    rng = random.Random(1)
    sources = ["hot"] * 4 + [None, "", "null", "Z", "é", "￮", "🏠"]
    texts = [
        *EDGE_CASE_TEXTS,
        "w " * 200_000,
        *("w " * rng.randrange(1, 900) for _ in range(600)),
    ]
    rows = [(n, text, None, rng.choice(sources)) for n, text in enumerate(texts)]
    rows.append((-1, None, None, "silent"))
    assert_mix_meets_its_targets(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )


def test_unit_sizes_give_exact_counts_regardless_of_partitioning(spark):
    docs = create_df(
        spark, DOC_SIZES_SCHEMA, [(n, "abc"[n % 3], 1) for n in range(900)]
    )
    mixes = [
        apply_mix(df, plan_mix(df, {"a": 5, "b": 1}, volume=1, max_copies=3))
        for df in (docs, docs.repartition(7))
    ]
    assert collect_as_dict(
        mixes[0].groupBy("source").sum("copies"), "source", "sum(copies)"
    ) == {
        "a": 750,
        "b": 150,
        "c": 0,
    }
    assert_same_rows(*mixes)
    assert_no_shuffle(mixes[0])


def test_inclusion_probability_is_proportional_to_size_and_capped_at_one(spark):
    docs = create_df(
        spark, DOC_SIZES_SCHEMA, [(n, "a", (1, 3, 16)[n % 3]) for n in range(9000)]
    )
    mixed = apply_mix(docs, plan_mix(docs, [1], volume=0.9))
    rates = collect_as_dict(mixed.groupBy("size").avg("copies"), "size", "avg(copies)")
    assert rates == {
        1: pytest.approx(0.2, abs=0.03),
        3: pytest.approx(0.6, abs=0.03),
        16: 1,
    }


def reference_sampling_draw(doc_id: int, size: int) -> float:
    """Derive a uniform value from Spark's xxhash64 of two zero seeds, the hashed ID and the size."""
    hash_value = 42
    hashed_id = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
    for part in (
        bytes(4),
        bytes(4),
        struct.pack("<Q", hashed_id),
        struct.pack("<q", size),
    ):
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return ((hash_value >> 12) + 0.5) / 2**52


def test_sample_matches_reference_pareto_sampling_with_tied_duplicates(spark):
    rng = random.Random(2)
    rows = [(n, "a", rng.randint(10, 30)) for n in range(300)]
    rows += rows[:40] * 2
    sizes = [size for _, _, size in rows]
    remainder = 0.25 * sum(sizes)

    def pareto_rank(row: tuple) -> float:
        prob = row[2] * remainder / sum(s * s for s in sizes)
        uniform = reference_sampling_draw(*row[::2])
        return uniform / (1 - uniform) * (1 - prob) / prob

    sampled_rows, cumulative_size = set(), 0
    for row in sorted(rows, key=pareto_rank):
        sampled_rows |= {row} if cumulative_size + row[2] / 2 <= remainder else set()
        cumulative_size += row[2]
    docs = create_df(spark, DOC_SIZES_SCHEMA, rows)
    mixed = apply_mix(docs, plan_mix(docs, [1], volume=1.25)).select("doc_id", "copies")
    assert_same_rows(mixed, [(row[0], 1 + (row in sampled_rows)) for row in rows])
    assert sampled_rows & set(rows[:40])


def test_handles_edge_case_rows_and_volume_above_source_capacity(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 7), (2, None, None), (3, None, 4)]
    docs = with_conflicting_columns(
        create_df(spark, DOC_SIZES_SCHEMA, rows), "target", "cutoff", "whole", "seed"
    )
    mixed = apply_mix(docs, plan_mix(docs, [1], volume=9))
    expected = [(*row, "extra") for row in [(1, 2), (1, 2), (None, 2), (2, 0), (3, 2)]]
    assert_same_rows(mixed.select("doc_id", "copies", "cutoff"), expected)
    assert apply_mix(docs.limit(0), plan_mix(docs.limit(0), [1])).isEmpty()
