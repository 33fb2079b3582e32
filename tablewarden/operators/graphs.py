"""Iterative graph algorithms: chain resolution and connected components.

Each iteration runs a few joins and stages the result, so query plans stay short and losing an
executor costs at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.relational import lookup, union_all
from tablewarden.plans.ordered import RunningAggregate, with_preceding_aggregates
from tablewarden.plans.staging import LoopState, stage


def resolve_move_chains(moves: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its final target by following moves in time order.

    ``moves`` has ``source``, ``target`` and a unique ``at``. A chain starts with the earliest move
    from a node, and always continues with the next later move from the node it has reached.
    Returns ``source``, the final ``target``, the number of ``hops`` and ``last_at``.

    Each move is linked to its successor once. Pointer jumping then doubles the distance covered in
    each iteration, so a chain of n moves takes about log2(n) iterations.
    """
    outgoing = moves.selectExpr("source AS place", "~at AS _back", "1 AS _kind", "at")
    incoming = moves.selectExpr("target AS place", "~at AS _back", "0 AS _kind", "at")
    events = with_preceding_aggregates(
        outgoing.union(incoming),
        ["place"],
        ["_back", "_kind"],
        next=RunningAggregate(F.min, F.expr("IF(_kind = 1, at, NULL)")),
    )
    links = stage(
        events.filter("_kind = 0").selectExpr(
            "at", "next", "place AS target", "1L AS hops", "at AS last_at"
        )
    )
    resolved_dfs = []
    while not (unresolved := links.filter("next IS NOT NULL")).isEmpty():
        successors = union_all([links, *resolved_dfs]).selectExpr(
            "at AS next", "struct(*) AS ahead"
        )
        resolved_dfs.append(links.filter("next IS NULL"))
        links = stage(
            lookup(unresolved, successors, "next", "inner").selectExpr(
                "at",
                "ahead.next",
                "ahead.target",
                "hops + ahead.hops AS hops",
                "ahead.last_at",
            )
        )
    first_moves = moves.groupBy("source").agg(F.min("at").alias("at"))
    return first_moves.join(union_all([links, *resolved_dfs]), "at").drop("at", "next")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component ``label`` to each node of the undirected graph with edges ``a``-``b``.

    The label is an arbitrary node of the component. Nodes with only self-loops are excluded.
    In each iteration, every node points to its lowest-ranked neighbour under a newly seeded hash.
    Pointer chains quickly end in a two-node cycle, and all nodes that reach the same cycle are
    merged. A star contracts in one iteration, and a path shrinks to about a quarter of its length
    regardless of node numbering, so the number of iterations is logarithmic.
    """
    contractions = []
    edge_state = LoopState()
    pointer_state = LoopState()
    edges = edge_state.advance(_normalise_edges(edges))
    while not edges.isEmpty():
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, near)")
        min_neighbour = F.expr(
            f"min_by(near, xxhash64({len(contractions)}, near)) AS label"
        )
        pointers = pointer_state.advance(neighbours.groupBy("node").agg(min_neighbour))
        propagated = _relabel(_relabel(pointers, "label", pointers), "label", pointers)
        paired = _relabel(
            propagated.withColumn("partner", F.col("label")), "partner", pointers
        )
        contractions.append(
            stage(paired.selectExpr("node", "least(label, partner) AS label"))
        )
        contracted = _relabel(
            _relabel(edges, "a", contractions[-1]), "b", contractions[-1], like=edges
        )
        edges = edge_state.advance(_normalise_edges(contracted))

    labels = (
        contractions.pop()
        if contractions
        else edges.selectExpr("a AS node", "b AS label")
    )
    for contraction in reversed(contractions):
        labels = _relabel(contraction, "label", labels)
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return ordered.distinct()


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    lookup_df = labels.selectExpr(f"node AS {column}", "label AS _label")
    joined = lookup(df, lookup_df, column, like=like)
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
