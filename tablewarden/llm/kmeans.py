"""Spherical k-means: fit unit centroids and assign vectors to cells by cosine similarity.

Large cell counts use a two-level inverted multi-index (Babenko and Lempitsky, 2012). Each level
covers half of the dimensions, and the cells are the Cartesian product of the levels' centroids. A
million cells then need only two thousand similarities per vector and two thousand centroids to
collect and broadcast, while the nearest-cell search remains exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import list_offsets, with_computed_columns
from tablewarden.llm.columns import uniform
from tablewarden.plans.staging import stage

ONE_LEVEL_CELLS = 4096
# Cap each level at 32 MiB, since it is collected and broadcast. Two levels allow 2**36 cells in 64
# dimensions, and 2**28 in 1,024.
MAX_CENTROID_VALUES = 2**23

_MAX_SCORES_PER_BATCH = 2**22
# Sum in fixed point so that results don't depend on row order.
_FIXED_POINT_SCALE = 2**24


class Cells(NamedTuple):
    """Unit centroids in ``levels``: one level over all dimensions, or two over alternating ones."""

    levels: Sequence[np.ndarray]

    @property
    def count(self) -> int:
        """The number of cells."""
        return math.prod(map(len, self.levels))

    @property
    def dimensions(self) -> int:
        """The total number of dimensions across all levels."""
        return sum(level.shape[1] for level in self.levels)

    @property
    def probes(self) -> int:
        """The number of cells to probe per vector for over 90% recall at cosine similarity 0.93."""
        return max(4, math.ceil(self.count**0.17))

    def nearest(
        self, unit_vectors: np.ndarray, probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's nearest cells, closest first, and their cosine similarities."""
        cells = np.zeros((len(unit_vectors), 1), np.int64)
        sums = np.zeros((len(unit_vectors), 1), np.float32)
        for level_index, level in enumerate(self.levels):
            # The top-k pairs can only contain each level's top-k centroids.
            centroid_ids, scores = _find_nearest_centroids(
                unit_vectors[:, level_index :: len(self.levels)], level, probes
            )
            cells = (cells[:, :, None] * len(level) + centroid_ids[:, None]).reshape(
                len(unit_vectors), -1
            )
            sums = (sums[:, :, None] + scores[:, None]).reshape(len(unit_vectors), -1)
            top_k = np.argsort(-sums, axis=1, kind="stable")[:, :probes]
            cells = np.take_along_axis(cells, top_k, 1)
            sums = np.take_along_axis(sums, top_k, 1)
        return cells, sums / math.sqrt(len(self.levels))


def normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimensions`` and L2-normalize them in double precision."""
    offsets = list_offsets(vectors)
    indices = offsets[:-1, None] + np.arange(dimensions)
    in_bounds = indices < offsets[1:, None]
    rows = np.zeros(indices.shape)
    rows[in_bounds] = vectors.flatten().to_numpy()[indices[in_bounds]]
    # Rescale first so that squaring extreme components doesn't overflow or underflow.
    max_abs = np.abs(rows).max(axis=1, keepdims=True)
    np.divide(rows, max_abs, out=rows, where=max_abs > 0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1)


def fit_cells(
    vectors: DataFrame, cells: int, dimensions: int, max_cosine: float
) -> Cells:
    """Fit about ``cells`` cells to (``id``, ``vector``) rows, training each level independently."""
    if cells <= ONE_LEVEL_CELLS or dimensions < 2:
        return Cells([fit_centroids(vectors, cells, dimensions, max_cosine)])
    levels = []
    for level_index in (0, 1):
        subvectors = vectors.withColumn(
            "vector", F.expr(f"filter(vector, (x, at) -> at % 2 = {level_index})")
        )
        level_dimensions = (dimensions + 1 - level_index) // 2
        levels.append(
            fit_centroids(
                subvectors, math.ceil(math.sqrt(cells)), level_dimensions, max_cosine
            )
        )
    return Cells(levels)


def fit_centroids(
    vectors: DataFrame,
    cells: int,
    dimensions: int,
    max_cosine: float,
    sample_per_cell: int = 40,
    iterations: int = 3,
) -> np.ndarray:
    """Fit up to ``cells`` centroids to (``id``, ``vector``) rows using Lloyd's algorithm.

    Iterations run in Spark on a hash-based sample of about ``sample_per_cell`` vectors per cell. A
    centroid is dropped if its similarity to an earlier one is at least ``max_cosine``, so that a
    dense cluster of any size is not split across many cells.
    """
    cells = max(1, min(cells, MAX_CENTROID_VALUES // dimensions))
    sample_key = uniform(0, "id")
    sample = vectors.filter(sample_key * vectors.count() <= cells * sample_per_cell)
    sample = stage(sample.select("id", "vector"))
    seeds = sample.orderBy(sample_key).limit(cells).toArrow()["vector"].combine_chunks()
    centroids = normalize_vectors(seeds, dimensions).astype(np.float32)
    for _ in range(iterations):
        centroids = _update_centroids(sample, centroids)
    distinct_masks = [
        ~np.tril(scores >= max_cosine, offset - 1).any(axis=1)
        for offset, scores in _iter_cosine_batches(centroids, centroids)
    ]
    return centroids[np.concatenate(distinct_masks)]


def with_cells(vectors: DataFrame, cells: Cells, probes: int) -> DataFrame:
    """Add each vector's ``probes`` nearest ``cells``, closest first, and the top ``cosine``."""
    broadcast_levels = vectors.sparkSession.sparkContext.broadcast([*cells.levels])

    def assign_cells(batch: pa.Array) -> list[pa.Array]:
        index = Cells(broadcast_levels.value)
        nearest, cosines = index.nearest(
            normalize_vectors(batch, index.dimensions), probes
        )
        return [_to_list_array(nearest), pa.array(cosines[:, 0])]

    return with_computed_columns(
        vectors, "vector", "cells array<long>, cosine float", assign_cells
    )


def _iter_cosine_batches(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    batch_size = max(1, _MAX_SCORES_PER_BATCH // len(centroids))
    for offset in range(0, len(unit_vectors), batch_size):
        yield offset, unit_vectors[offset : offset + batch_size].astype(
            np.float32
        ) @ centroids.T


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    cells = np.empty((len(unit_vectors), min(k, len(centroids))), np.int32)
    cosines = np.empty(cells.shape, np.float32)
    for offset, scores in _iter_cosine_batches(unit_vectors, centroids):
        rows = np.arange(len(scores))
        for probe in range(cells.shape[1]):
            cells[offset + rows, probe] = nearest = scores.argmax(axis=1)
            cosines[offset + rows, probe], scores[rows, nearest] = (
                scores[rows, nearest],
                -np.inf,
            )
    return cells, cosines


def _to_list_array(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Set each centroid to the normalized mean of its vectors, leaving empty cells unchanged."""

    def assign_cells(batch: pa.Array) -> list[pa.Array]:
        unit_vectors = normalize_vectors(batch, centroids.shape[1])
        cells, _ = _find_nearest_centroids(unit_vectors, centroids, 1)
        return [
            pa.array(cells[:, 0]),
            _to_list_array((unit_vectors * _FIXED_POINT_SCALE).astype(np.int32)),
        ]

    assigned = with_computed_columns(
        sample, "vector", "cell int, unit array<int>", assign_cells
    )
    components = assigned.select("cell", F.posexplode("unit").alias("axis", "value"))
    totals = (
        components.groupBy("cell", "axis").agg(F.sum("value").alias("total")).toArrow()
    )
    sums = np.zeros(centroids.shape)
    sums[totals["cell"].to_numpy(), totals["axis"].to_numpy()] = totals[
        "total"
    ].to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.where(norms > 0, sums / norms.clip(min=1), centroids).astype(np.float32)
