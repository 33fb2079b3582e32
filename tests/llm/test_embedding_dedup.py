"""Tests for embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewarden.llm import kmeans, queries
from tablewarden.llm.embedding_dedup import find_embedding_duplicates
from tablewarden.llm.kmeans import Cells, fit_cells, fit_centroids
from tests import sequential
from tests.llm.corpus import (
    collect_sorted_by_id,
    read_rows,
    create_df,
    with_conflicting_columns,
    write_table,
)
from tests.support import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float | np.ndarray
) -> np.ndarray:
    """Rotate unit vectors in random directions to the given cosine similarity with the originals."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    groups = sequential.connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (n, adjacency[n].sum() - 1, min(group), n == min(group))
        for n, group in groups.items()
    ]


def as_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))


def test_tiled_skewed_groups_match_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(1)
    centres = normalize(rng.normal(size=(300, 16)))
    tight_cluster = rotate_vectors(
        rng, centres[[0] * 400], rng.uniform(0.985, 1, (400, 1))
    )
    loose_cluster = rotate_vectors(
        rng, centres[[0] * 100], rng.uniform(0.9, 0.98, (100, 1))
    )
    borderline = rotate_vectors(
        rng, centres[:100], 0.93 + rng.choice([-1e-9, 1e-9], (100, 1))
    )
    duplicates = centres[[1] * 300]
    scaled = 1e30 * centres[2:4]
    vectors = np.vstack(
        [centres, tight_cluster, loose_cluster, borderline, duplicates, scaled]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    df = create_df(spark, EMBEDDINGS_SCHEMA, as_rows(vectors, labels))
    result_df = find_embedding_duplicates(
        df, group="label", cell_size=100, block_size=64
    )
    assert collect_sorted_by_id(result_df) == brute_force_dedup(vectors, labels)


def test_recall_at_the_threshold_with_many_cells(spark):
    rng = np.random.default_rng(2)
    originals = normalize(rng.normal(size=(4000, 64)))
    vectors = np.vstack([originals, rotate_vectors(rng, originals[:1000], 0.931)])
    df = create_df(spark, EMBEDDINGS_SCHEMA, as_rows(vectors, np.zeros(5000, int)))
    dropped = find_embedding_duplicates(df, cell_size=10).filter("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - 4000 and row.n_links == 1 for row in dropped
    )
    assert len(dropped) >= 0.9 * 1000


def test_loose_cluster_with_two_level_cells_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "ONE_LEVEL_CELLS", 1)
    rng = np.random.default_rng(4)
    centres = normalize(rng.normal(size=(200, 63)))
    loose_cluster = rotate_vectors(
        rng, centres[[0] * 700], rng.uniform(0.96, 0.98, (700, 1))
    )
    vectors = np.vstack(
        [centres, loose_cluster, rotate_vectors(rng, centres[[1] * 300], 0.999)]
    )
    labels = np.zeros(len(vectors), int)
    df = create_df(spark, EMBEDDINGS_SCHEMA, as_rows(vectors, labels))
    result_df = find_embedding_duplicates(df, cell_size=20, block_size=256)
    assert collect_sorted_by_id(result_df) == brute_force_dedup(vectors, labels)


def cell_overlap_rate(cells: Cells, rng: np.random.Generator) -> float:
    vectors = normalize(rng.normal(size=(2000, 64)))
    pairs = vectors, rotate_vectors(rng, vectors, 0.931)
    left_cells, right_cells = (cells.nearest(side, cells.probes)[0] for side in pairs)
    return (left_cells[:, :, None] == right_cells[:, None]).any(axis=(1, 2)).mean()


def test_recall_holds_across_cell_counts(spark):
    rng = np.random.default_rng(5)
    vectors = enumerate(rng.normal(size=(10_000, 64)).tolist())
    fitted_cells = fit_cells(
        create_df(spark, "id long, vector array<double>", vectors), 2**16, 64, 0.93
    )
    assert fitted_cells.count == 2**16 and cell_overlap_rate(fitted_cells, rng) >= 0.9
    for size in (2**10, 2**12, 2**14):
        levels = [
            normalize(rng.normal(size=(size, 32))).astype(np.float32) for _ in range(2)
        ]
        assert cell_overlap_rate(Cells(levels), rng) >= 0.9


def test_two_level_nearest_centroids_match_exhaustive_search():
    rng = np.random.default_rng(6)
    even, odd, vectors = (
        normalize(rng.normal(size=shape)) for shape in ((9, 3), (7, 2), (50, 5))
    )
    centroids = np.empty((9, 7, 5))
    centroids[:, :, ::2], centroids[:, :, 1::2] = even[:, None], odd
    cosines = vectors @ normalize(centroids.reshape(63, 5)).T
    cells, actual_cosines = Cells([even, odd]).nearest(vectors, 5)
    assert np.array_equal(cells, np.argsort(-cosines)[:, :5])
    assert np.allclose(actual_cosines, -np.sort(-cosines)[:, :5], atol=1e-6)


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    ids, *inputs = (
        np.array([row[n] for row in rows]) for n in ("vec_id", "embedding", "label")
    )
    expected = [
        (ids[n], links, ids[min_index], is_kept)
        for n, links, min_index, is_kept in brute_force_dedup(*inputs)
    ]
    assert (
        collect_sorted_by_id(queries.embedding_near_duplicates(spark, sample_dir))
        == expected
    )


def test_invalid_vectors_have_no_matches(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    unmatched = [(row[0], 0, row[0], True) for row in rows]
    rows += [(30, [1e-300, 0.0], 1), (31, [1e300, 0.0], 1), (32, [1.0, 0.1], 1)]
    rows += [(40, [0.0, 0.0, 1.0], 1), (41, [0.0, 0.0, 2.0], 1)]
    matched = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    matched += [(40, 1, 40, True), (41, 1, 40, False)]
    folder = write_table(tmp_path, "embeddings", EMBEDDINGS_SCHEMA, rows)
    assert (
        collect_sorted_by_id(queries.embedding_near_duplicates(spark, folder))
        == unmatched + matched
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    df = create_df(
        spark, EMBEDDINGS_SCHEMA, [(None, [1.0], 1), (1, [1.0], 1), (1, [1.0], 1)]
    )
    df = with_conflicting_columns(df, "group", "vector", "cell", "kept")
    expected = [(None, 0, None, True), (1, 1, 1, True), (1, 1, 1, True)]
    assert_same_rows(find_embedding_duplicates(df, group="label"), expected)
    assert find_embedding_duplicates(df.limit(0)).isEmpty()


def test_centroids_converge_to_one_per_cluster(spark):
    rng = np.random.default_rng(3)
    vectors = rotate_vectors(rng, np.eye(8)[[0, 1, 2] * 100], 0.995)
    df = create_df(spark, "id long, vector array<double>", enumerate(vectors.tolist()))
    centroids = fit_centroids(df, cells=12, dimensions=8, max_cosine=0.93)
    assert sorted(centroids.argmax(axis=1)) == [0, 1, 2]
    assert centroids.max(axis=1) == pytest.approx(1, abs=0.003)
