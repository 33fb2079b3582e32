"""Build a prefix trie of conversation turns to measure the savings from prefix sharing.

The trie is aggregated bottom-up. At each depth, the conversations that end there are combined with
the completed nodes from the level below. Grouping them by prefix gives the level's nodes and their
totals, and dropping the last turn gives the grouping key for the level above.

Conversations are sorted by their turns and split into evenly sized chunks, regardless of prefix
skew. A node's members are contiguous in that order, so a chunk completes every node except those on
the paths of its first and last conversation. These boundary paths and their partial totals feed a
much smaller reduce pass of the same kind. The number of passes doesn't depend on the depth.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.llm.batches import (
    make_batch_converter,
    limit_arrow_batch_size,
    iter_rows,
)
from tablewarden.llm.columns import null_to_empty
from tablewarden.operators.relational import lookup, semi_join, union_all
from tablewarden.plans.skew import get_shuffle_partitions
from tablewarden.plans.staging import stage

# Each turn is encoded as a fixed-width path step: a digest of its role and text, plus the text size.
_DIGEST_BYTES, _SIZE_BYTES = 16, 4
_STEP_BYTES = _DIGEST_BYTES + _SIZE_BYTES
# A chunk emits two boundary paths, so it must consume more than two, regardless of their length.
_MIN_PATHS = 8
_IDS_PER_BLOCK_BITS = 16

_CONTENT_COLUMNS = ("role", "text")
_TOTALS_SCHEMA = (
    "conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
)
_NODE_SCHEMA = f"node_id binary, parent_id binary, depth long, parent_conv_id long, {_TOTALS_SCHEMA}"
_REDUCED_SCHEMA = f"{_NODE_SCHEMA}, path binary, loads array<array<long>>"


class Trie(NamedTuple):
    """The trie's ``nodes``, and ``endings`` mapping each ``conv_id`` to its terminal ``node_id``."""

    nodes: DataFrame
    endings: DataFrame


class _Totals(NamedTuple):
    conv_id: int
    n_convs: int
    n_children: int = 0
    n_leaves: int = 0
    saved_bytes: int = 0

    def plus(self, other: _Totals) -> _Totals:
        return _Totals(min(self.conv_id, other.conv_id), *map(add, self[1:], other[1:]))


class _Path:
    """An encoded turn sequence with its node ids and ``loads``, the partial totals by depth."""

    def __init__(self, steps: bytes, loads: Sequence[Sequence[int]]) -> None:
        self.steps, self.loads = steps, loads
        hasher = hashlib.sha256()
        self.ids = [hasher.digest()]
        for offset in range(0, len(steps), _STEP_BYTES):
            hasher.update(steps[offset : offset + _STEP_BYTES])
            self.ids.append(hasher.digest())

    def text_bytes(self, depth: int) -> int:
        end = depth * _STEP_BYTES
        return int.from_bytes(self.steps[end - _SIZE_BYTES : end]) if depth else 0


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = 20_000
) -> Trie:
    """Build the prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, with the root at ``depth`` 0. Its members are the
    ``n_convs`` conversations that start with that prefix. A node has a ``node_id`` and its minimum
    member id as ``conv_id``; ``parent_id`` and ``parent_conv_id`` hold the same for its parent.
    ``n_children`` counts its children and ``n_leaves`` the leaves of its subtree. ``saved_bytes``
    is the text size that the subtree saves by storing each turn once rather than per member.

    ``conversations`` may list additional ids, which end at the root if they have no turns. A task
    buffers about ``chunk_turns`` turns at a time, or eight conversations if that is more. Only 20
    bytes per turn are shuffled, regardless of text length.

    Null turn numbers sort first, and a null role or text is treated as empty. Ties on turn are
    broken by role and then text, and duplicate rows count as repeated turns. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored. Empty input yields no nodes, not even a root.
    """
    limit_arrow_batch_size(turns.sparkSession)
    paths = _build_paths(turns, conversations)
    end_depth = F.array(F.length("path") / _STEP_BYTES).cast("array<long>")
    initial_totals = F.concat(end_depth, F.array("conv_id", F.lit(1)))
    pending = paths.select("path", F.array(initial_totals).alias("loads"))
    pass_outputs = []
    partitioned = pending.repartitionByRange("path", "loads")
    while True:
        pass_outputs.append(_run_reduce_pass(partitioned, chunk_turns))
        pending = pass_outputs[-1].dropna(subset="path").select("path", "loads")
        n_paths, n_bytes = pending.agg(
            F.count("*"), F.sum(F.length("path") + _STEP_BYTES)
        ).first()
        n_chunks = math.ceil(
            min(n_paths / _MIN_PATHS, (n_bytes or 0) / _STEP_BYTES / chunk_turns)
        )
        if n_chunks <= 1:
            break
        partitioned = pending.repartitionByRange(
            min(n_chunks, get_shuffle_partitions(paths)), "path", "loads"
        )
    pass_outputs.append(_run_reduce_pass(pending.repartition(1), None))

    first_pass, *later_passes = [
        df.dropna(subset="node_id").drop("path", "loads") for df in pass_outputs
    ]
    nodes = union_all([first_pass, *later_passes])
    parent_resolved = "parent_conv_id IS NOT NULL OR depth = 0"
    parents = union_all(later_passes).selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    unresolved = nodes.filter(f"NOT ({parent_resolved})").drop("parent_conv_id")
    nodes = union_all(
        [nodes.filter(parent_resolved), lookup(unresolved, parents, "parent_id")]
    )
    return Trie(
        nodes, paths.select("conv_id", F.unhex(F.sha2("path", 256)).alias("node_id"))
    )


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Return, per terminal node, the SHA-256 of the sorted, comma-joined ids that end there.

    Ids are serialized in blocks, in parallel. SHA-256 must be computed sequentially, so a node's
    blocks are then streamed through a single task, which holds only one block at a time.
    """

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for node_id, blocks in groupby(iter_rows(batches), key=itemgetter(0)):
            hasher = hashlib.sha256(next(blocks)[2].encode())
            for _, _, ids in blocks:
                hasher.update(f",{ids}".encode())
            yield node_id, hasher.hexdigest()

    limit_arrow_batch_size(endings.sparkSession)
    block = F.shiftright("conv_id", _IDS_PER_BLOCK_BITS).alias("block")
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    blocks = endings.groupBy("node_id", block).agg(F.array_join(ids, ",").alias("ids"))
    sorted_blocks = blocks.repartition("node_id").sortWithinPartitions(
        "node_id", "block"
    )
    schema = "node_id binary, ends_sha256 string"
    to_batches = make_batch_converter(schema)
    return sorted_blocks.mapInArrow(
        lambda batches: to_batches(iter_digests(batches)), schema
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path``. Text is shuffled only when needed as a tiebreaker."""
    conv_id = F.col("conv_id").cast("long")
    turns = turns.select(
        conv_id, "turn", *[null_to_empty(name).alias(name) for name in _CONTENT_COLUMNS]
    )
    digest = F.sha2(F.concat_ws(":", F.octet_length("role"), *_CONTENT_COLUMNS), 256)
    size_hex = F.lpad(F.hex(F.octet_length("text")), 2 * _SIZE_BYTES, "0")
    turns = turns.withColumn(
        "step", F.concat(digest.substr(1, 2 * _DIGEST_BYTES), size_hex)
    )

    def aggregate_paths(df: DataFrame, *sort_columns: str) -> DataFrame:
        sortable_step = F.when(F.isnotnull("step"), F.struct(*sort_columns, "step"))
        df = df.dropna(subset="conv_id").groupBy("conv_id")
        df = df.agg(F.sort_array(F.collect_list(sortable_step)).alias("turns"))
        tie_condition = "turn.turn <=> get(turns, at - 1).turn AND turn.step != get(turns, at - 1).step"
        return stage(
            df.selectExpr(
                "conv_id",
                "unhex(array_join(turns.step, '')) AS path",
                f"size(filter(turns, (turn, at) -> {tie_condition})) > 0 AS tied",
            )
        )

    all_rows = (
        turns
        if conversations is None
        else union_all([turns, conversations.select(conv_id)])
    )
    paths = aggregate_paths(all_rows, "turn")
    if (tied_paths := paths.filter("tied")).isEmpty():
        return paths
    resolved_paths = aggregate_paths(
        semi_join(turns, tied_paths, "conv_id", unique=True), "turn", *_CONTENT_COLUMNS
    )
    return union_all([paths.filter("NOT tied"), resolved_paths])


def _run_reduce_pass(partitioned: DataFrame, chunk_turns: int | None) -> DataFrame:
    """Reduce each chunk to its completed nodes and the boundary paths for the next pass.

    If ``chunk_turns`` is None, a single task holds all remaining paths and completes every node.
    """
    to_batches = make_batch_converter(_REDUCED_SCHEMA)

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (_Path(*row) for row in iter_rows(batches))
        for chunk in _chunk_paths(paths, chunk_turns or math.inf):
            yield from to_batches(
                _reduce_chunk(chunk, [chunk[0], chunk[-1]] if chunk_turns else [])
            )

    return stage(
        partitioned.sortWithinPartitions("path", "loads").mapInArrow(
            reduce_partition, _REDUCED_SCHEMA
        )
    )


def _chunk_paths(paths: Iterable[_Path], chunk_turns: float) -> Iterator[list[_Path]]:
    chunk, size = [], 0
    for path in paths:
        chunk.append(path)
        size += len(path.ids)
        if size >= chunk_turns and len(chunk) >= _MIN_PATHS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _reduce_chunk(
    paths: Sequence[_Path], boundary_paths: Sequence[_Path]
) -> Iterator[tuple]:
    """Yield completed nodes, deepest first, then ``boundary_paths`` with their partial totals."""
    inputs_by_depth = defaultdict(list)
    boundary_totals = defaultdict(list)
    for path in paths:
        for depth, *totals in path.loads:
            inputs_by_depth[depth].append((path, _Totals(*totals)))

    completed: list[tuple[_Path, _Totals]] = []
    for depth in range(max(inputs_by_depth), -1, -1):
        child_totals = [
            (path, totals._replace(n_children=1)) for path, totals in completed
        ]
        level = _regroup([*child_totals, *inputs_by_depth.pop(depth, [])], depth)
        boundary_nodes = {p.ids[depth]: p for p in boundary_paths if depth < len(p.ids)}
        for path, totals in completed:
            parent_id = path.ids[depth]
            parent_conv_id = (
                None if parent_id in boundary_nodes else level[parent_id][1].conv_id
            )
            yield path.ids[
                depth + 1
            ], parent_id, depth + 1, parent_conv_id, *totals, None, None
        completed = []
        for node_id, (path, totals) in level.items():
            if node_id in boundary_nodes:
                boundary_totals[boundary_nodes[node_id].steps].append([depth, *totals])
            else:
                completed.append(
                    (path, _finalize_totals(totals, path.text_bytes(depth)))
                )
    for path, totals in completed:
        yield path.ids[0], None, 0, None, *totals, None, None
    for steps, partial_totals in boundary_totals.items():
        yield *[None] * (4 + len(_Totals._fields)), steps, partial_totals


def _regroup(
    members: Iterable[tuple[_Path, _Totals]], depth: int
) -> dict[bytes, tuple[_Path, _Totals]]:
    level = {}
    for path, totals in members:
        node_id = path.ids[depth]
        level[node_id] = path, (
            totals.plus(level[node_id][1]) if node_id in level else totals
        )
    return level


def _finalize_totals(totals: _Totals, text_bytes: int) -> _Totals:
    saved_bytes = totals.saved_bytes + (totals.n_convs - 1) * text_bytes
    return totals._replace(n_leaves=totals.n_leaves or 1, saved_bytes=saved_bytes)
