"""Test SimHash groups against all-pairs comparison, and connected components against set merging."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tablewarden.llm import components, queries
from tablewarden.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests import sequential
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD,
    collect_sorted_by_id,
    prose,
    read_rows,
    create_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows, collect_as_dict


def reference_fingerprint(text: str) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_all_pairs_comparison(spark, sample_dir, tmp_path, no_broadcast):
    rng = random.Random(1)
    base_text = prose(rng, 500)
    texts = [*EDGE_CASE_TEXTS, "ONE  two", "É a", "é a", "a b c d", prose(rng, 70_000)]
    texts += ["a copy"] * 300
    texts += [f"{base_text} {prose(rng, 3)}" for _ in range(80)]
    texts += [doc["text"] for doc in read_rows(sample_dir, "documents")[:300]]
    fingerprints = [reference_fingerprint(text or "") for text in texts]
    pairs = combinations(range(len(texts)), 2)
    groups = sequential.connected_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    data_dir = write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, enumerate(texts))
    result = collect_sorted_by_id(queries.document_near_duplicates(spark, data_dir))
    assert result == [
        (n, f"{fingerprints[n]:016x}", min(groups[n])) for n in range(len(texts))
    ]


@pytest.mark.parametrize(("distance", "bucket_size"), [(0, 1), (2, 12), (3, 100)])
def test_skewed_buckets_emit_each_pair_exactly_once(spark, distance, bucket_size):
    rng = random.Random(2)
    base_fingerprint = rng.getrandbits(64)
    noisy_bits = [63, *rng.sample(range(63), 11)]
    flip_masks = [
        sum(1 << bit for bit in noisy_bits if rng.random() < 0.3) for _ in range(400)
    ]
    fingerprints = {base_fingerprint ^ mask for mask in flip_masks}
    fingerprints = sorted(fingerprints | {rng.getrandbits(64) for _ in range(50)})
    signed_rows = [
        (int.from_bytes(fp.to_bytes(8), signed=True), n)
        for n, fp in enumerate(fingerprints)
    ]
    result = find_close_pairs(
        create_df(spark, "fingerprint long, id long", signed_rows),
        distance,
        bucket_size,
    )
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    assert_same_rows(result.selectExpr("least(a, b)", "greatest(a, b)"), expected)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (5, "a b"),
        (5, "a b"),
        (6, "A B"),
        (7, "other"),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), "fingerprint", "lowest"
    )
    expected_groups = [(None, None), (5, 5), (5, 5), (6, 5), (7, 7), (8, 8), (9, 8)]
    assert_same_rows(
        find_near_duplicates(docs).select("doc_id", "component_id"), expected_groups
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id"), [(None,), (5,), (7,), (8,)])
    assert find_near_duplicates(docs.limit(0)).isEmpty()


def test_components_merge_across_partitions_and_batches(
    spark, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(components, "LINKS_PER_BATCH", 1)
    rng = random.Random(3)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((30_000, leaf) for leaf in range(1000, 23_000)),
        (500, 500),
    ]
    edges += [tuple(rng.sample(range(2**40, 2**40 + 300), 2)) for _ in range(150)]
    result = components.find_component_roots(
        create_df(spark, "a long, b long", edges).repartition(6)
    )
    groups = sequential.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots = {id(group): group for group in groups.values()}
    roots = {key: min(group) for key, group in roots.items()}
    expected = {node: roots[id(group)] for node, group in groups.items()}
    assert collect_as_dict(result, "node", "parent") == {
        n: root for n, root in expected.items() if n != root
    }
