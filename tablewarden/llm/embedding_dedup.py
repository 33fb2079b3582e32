"""Find near-duplicate embeddings by comparing vectors within spherical k-means cells."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.components import contract_edges, find_component_roots
from tablewarden.llm.kmeans import Cells, fit_cells, normalize_vectors, with_cells
from tablewarden.operators.relational import lookup, union_all
from tablewarden.plans.staging import stage, stage_result
from tablewarden.sources.literals import create_empty_df

# Allows for single-precision rounding error in the cosine similarity to a centroid.
_CORE_MARGIN = 1e-4
# -1 is free as a sentinel: memberships encode cells from 0 upward and cores from -2 downward.
_NO_CORE = _NOWHERE = -1
_CONTENT_HASH_COLUMNS = ["high", "low"]
_CELL_KEY = ["group", "length", "cell"]
_LINK_SCHEMA = "id long, n_links long, parent long"


def find_embedding_duplicates(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group: str | None = None,
    threshold: float = 0.93,
    cell_size: int = 256,
    probes: int | None = None,
    block_size: int = 2048,
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and whether it is ``kept``.

    Vectors with the same ``group`` and length are linked if their cosine similarity, computed in
    double precision, is at least ``threshold``. Each connected component is identified by its
    minimum id, and that vector is kept.

    Exact duplicates are merged first. One cell is fitted per ``cell_size`` vectors in the largest
    group, and each vector is assigned to its ``probes`` nearest cells (the default grows with the
    cell count). Only vectors that share a cell are compared, so false negatives are possible but
    false positives are not. Cells of any size are compared exhaustively, in tiles of about
    ``block_size`` by ``block_size`` that return link counts and parent pointers instead of pairs.

    A row has no links if its id, group or vector is null, or its vector is empty, zero or has a
    null or non-finite element. It is kept as its own component. Repeated rows are exact duplicates:
    they link to each other and get the same result. Other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    hashed_df = _with_content_hash(df, id_column, vector_column, group)
    spark = df.sparkSession

    def deduplicate_and_assign_cells() -> DataFrame:
        by_hash = hashed_df.dropna(subset=_CONTENT_HASH_COLUMNS).groupBy(
            *_CONTENT_HASH_COLUMNS, "group"
        )
        distinct_df = by_hash.agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
        distinct_df = stage(distinct_df.withColumn("length", F.size("vector")))
        group_sizes_df = distinct_df.groupBy("group", "length").count()
        if (
            largest_group := group_sizes_df.orderBy(F.desc("count"), "length").first()
        ) is None:
            return distinct_df
        num_cells = math.ceil(largest_group["count"] / cell_size)
        cells = fit_cells(distinct_df, num_cells, largest_group["length"], threshold)
        return _with_cores(distinct_df, cells, probes or cells.probes, threshold)

    distinct_df = stage_result(spark, deduplicate_and_assign_cells)
    links_df = create_empty_df(spark, _LINK_SCHEMA)
    if not distinct_df.isEmpty():
        assigned_df = distinct_df.drop(*_CONTENT_HASH_COLUMNS)
        link_dfs = [
            _compute_core_links(assigned_df),
            _compute_tile_links(assigned_df, threshold, block_size),
        ]
        links_df = stage_result(spark, lambda: union_all(link_dfs))

    link_counts_df = links_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots_df = find_component_roots(links_df.select("id", "parent")).toDF(
        "id", "lowest"
    )
    results_df = distinct_df.join(link_counts_df, "id", "left").join(
        roots_df, "id", "left"
    )
    results_df = results_df.selectExpr(
        *_CONTENT_HASH_COLUMNS,
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(lowest, id) AS lowest",
    )
    component_id = F.coalesce("lowest", "id")
    return lookup(
        hashed_df.select("id", *_CONTENT_HASH_COLUMNS),
        results_df,
        _CONTENT_HASH_COLUMNS,
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _with_content_hash(
    df: DataFrame, id_column: str, vector_column: str, group: str | None
) -> DataFrame:
    """Add a 128-bit hash that identifies exact duplicates, or null for rows that can't link."""
    projected_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        (F.lit(0) if group is None else F.col(group)).alias("group"),
    )
    is_valid = F.expr(
        "id IS NOT NULL AND group IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    hashes = {
        key: F.xxhash64(F.lit(key), "group", "vector") for key in _CONTENT_HASH_COLUMNS
    }
    return projected_df.withColumns(
        {key: F.when(is_valid, value) for key, value in hashes.items()}
    )


def _with_cores(
    vectors_df: DataFrame, cells: Cells, probes: int, threshold: float
) -> DataFrame:
    """Add ``cells``, and set ``core`` to the nearest cell if within half the threshold angle.

    All vectors in a core are guaranteed to link, so those pairs are counted without comparison.
    """
    is_near_centroid = (
        F.col("cosine") >= math.cos(math.acos(threshold) / 2) + _CORE_MARGIN
    )
    core = F.when(
        is_near_centroid & (F.col("length") == cells.dimensions), F.col("cells")[0]
    )
    assigned_df = with_cells(vectors_df, cells, probes)
    return assigned_df.withColumn("core", core.otherwise(_NO_CORE)).drop("cosine")


def _compute_core_links(assigned_df: DataFrame) -> DataFrame:
    members_df = assigned_df.filter(F.col("core") != _NO_CORE).select(
        "id", "copies", "group", "core"
    )
    cores_df = members_df.groupBy("group", "core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("parent")
    )
    joined_df = lookup(members_df, cores_df, ["group", "core"], "inner")
    return joined_df.selectExpr("id", "total - copies AS n_links", "parent")


def _compute_tile_links(
    assigned_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Split oversized cells into blocks, and compare each pair of a cell's blocks in a task.

    A cell's largest core gets dedicated blocks that need no comparison with each other, so the
    cost of a large group of near-duplicates is linear in its size.
    """
    members_df = assigned_df.withColumn("cell", F.explode("cells"))
    core_sizes_df = members_df.groupBy(*_CELL_KEY, "core").agg(
        F.count("*").alias("size")
    )
    cell_stats_df = core_sizes_df.groupBy(_CELL_KEY).agg(
        F.sum("size").alias("total"),
        F.max(F.when(F.col("core") != _NO_CORE, F.struct("size", "core"))).alias(
            "main"
        ),
    )
    layout_df = cell_stats_df.filter(F.col("total") > block_size).selectExpr(
        *_CELL_KEY,
        "main.core AS main_core",
        f"greatest(ceil((total - coalesce(main.size, 0)) / {block_size}), 1) AS loose_blocks",
        f"ceil(main.size / {block_size}) AS core_blocks",
    )
    joined_df = lookup(members_df, stage(layout_df), _CELL_KEY).fillna(
        {"loose_blocks": 1, "core_blocks": 0}
    )
    blocks_df = joined_df.selectExpr(
        "*",
        "IF(core = main_core, loose_blocks + pmod(xxhash64(id), core_blocks),"
        " pmod(xxhash64(id), loose_blocks)) AS block",
        "explode(sequence(0, loose_blocks + IF(core = main_core, 0, core_blocks) - 1)) AS partner",
    )
    tiles_df = blocks_df.selectExpr(
        *members_df.columns,
        "block",
        "least(block, partner) AS i",
        "greatest(block, partner) AS j",
    )
    return tiles_df.groupBy(*_CELL_KEY, "i", "j").applyInArrow(
        lambda tile: _compare_tile(tile, threshold), _LINK_SCHEMA
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the linked vectors of a tile, with their link counts and lowest reachable ids."""
    cell, length, i, j = (
        tile[name][0].as_py() for name in ("cell", "length", "i", "j")
    )
    ids, copies, cores, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "core", "block")
    )
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    # Count each pair once: in its shared core if it has one, otherwise in its lowest shared cell.
    memberships = np.column_stack([np.where(cells < cell, cells, _NOWHERE), -2 - cores])
    if any(
        (memberships == code).any(axis=1).all()
        for code in {*memberships[0]} - {_NOWHERE}
    ):
        return pa.table(dict.fromkeys(("id", "n_links", "parent"), ids[:0]))

    unit_vectors = normalize_vectors(tile["vector"].combine_chunks(), length)
    rows = np.flatnonzero(blocks == i)
    columns = np.flatnonzero(blocks == j)
    adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= threshold
    adjacency = np.triu(adjacency, 1) if i == j else adjacency
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    adjacency = adjacency[row_mask][:, column_mask]
    adjacency &= ~_shared_cell_mask(memberships[rows], memberships[columns])

    link_counts = np.zeros(len(ids), np.int64)
    edge_weights = adjacency.astype(np.float64)
    link_counts[rows] += (edge_weights @ copies[columns]).astype(np.int64)
    link_counts[columns] += (copies[rows] @ edge_weights).astype(np.int64)
    parents = _find_tile_components(adjacency, rows, columns, len(ids))
    return pa.table({"id": ids, "n_links": link_counts, "parent": ids[parents]}).filter(
        link_counts > 0
    )


def _shared_cell_mask(row_cells: np.ndarray, column_cells: np.ndarray) -> np.ndarray:
    """Return a mask of the vector pairs whose memberships include a common cell or core."""
    shared_cells = np.setdiff1d(np.intersect1d(row_cells, column_cells), [_NOWHERE])
    left, right = (
        (cells[:, :, None] == shared_cells).any(axis=1)
        for cells in (row_cells, column_cells)
    )
    return left.astype(np.float32) @ right.astype(np.float32).T > 0


def _find_tile_components(
    adjacency: np.ndarray, rows: np.ndarray, columns: np.ndarray, size: int
) -> np.ndarray:
    """Find connected components using one edge per vector per pass, without listing all pairs."""
    parents = np.arange(size)
    while (cross_edges := adjacency & (parents[rows, None] != parents[columns])).any():
        row_mask = cross_edges.any(axis=1)
        column_mask = cross_edges.any(axis=0)
        src = [np.arange(size), rows[row_mask], columns[column_mask]]
        dst = [
            parents,
            columns[cross_edges.argmax(axis=1)[row_mask]],
            rows[cross_edges.argmax(axis=0)[column_mask]],
        ]
        nodes, roots = contract_edges(np.concatenate(src), np.concatenate(dst))
        parents[nodes] = roots
    return parents
