"""Test the prefix trie against brute-force prefix enumeration. The chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pytest

from tablewarden.llm import queries
from tablewarden.llm.prefix_trie import build_trie
from tests.llm.corpus import read_rows, create_df, with_conflicting_columns
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SUMMARY_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_bytes",
]


def group_by_conversation(rows: Iterable[Sequence]) -> dict[int, list[tuple[str, str]]]:
    sortable_rows = [
        (c, t is not None, t or 0, role or "", text or "") for c, t, role, text in rows
    ]
    conversations = defaultdict(list)
    for conv_id, _, _, role, text in sorted(
        row for row in sortable_rows if row[0] is not None
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def reference_trie(
    conversations: Mapping[int, Sequence[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = []
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[node], children[node]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        node_saved_bytes = (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
        saved_bytes = node_saved_bytes + sum(
            saved_bytes for _, saved_bytes in child_stats
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode())
        totals = len(ids), len(child_stats), n_leaves, saved_bytes
        rows.append((ids[0], len(node), parent_id, *totals, digest.hexdigest()))
        children[node[:-1]].append((n_leaves, saved_bytes))
    return rows


def generate_branching_turns(rng: random.Random, n_conversations: int) -> list[tuple]:
    """Generate turns for conversations that fork from earlier ones; about a third duplicate the first."""
    conversations = [["Hello", "Hi", "Bye"]]
    while len(conversations) < n_conversations:
        parent = rng.choice(conversations)
        fork = parent[: rng.randint(0, len(parent))] + rng.choices(
            "aé🏠", k=rng.randint(0, 4)
        )
        conversations.append(conversations[0] if rng.random() < 1 / 3 else fork)
    ids = rng.sample(range(-(10**5), 10**6), n_conversations)
    return [
        (conv_id, 10 * turn, ("user", "assistant")[turn % 2], text)
        for conv_id, conversation in zip(ids, conversations)
        for turn, text in enumerate(conversation)
    ]


@pytest.mark.parametrize("chunk_turns", [1, 200])
def test_trie_is_independent_of_chunk_size(
    spark, no_broadcast, fixed_partitions, chunk_turns
):
    rows = generate_branching_turns(random.Random(chunk_turns), 400)
    trie = build_trie(create_df(spark, TURNS_SCHEMA, rows), chunk_turns=chunk_turns)
    expected = reference_trie(group_by_conversation(rows))
    assert_same_rows(trie.nodes.select(SUMMARY_COLUMNS), [row[:-1] for row in expected])


def test_digests_match_reference_across_id_blocks(spark):
    rows = generate_branching_turns(random.Random(3), 300)
    result = queries.build_trie_report(create_df(spark, TURNS_SCHEMA, rows))
    assert_same_rows(result, reference_trie(group_by_conversation(rows)))


def test_handles_edge_case_rows(spark):
    long_conv_rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id in (7, 8)
        for turn in range(150 * conv_id)
    ]
    rows = [
        *[
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, None, None, None),
            (1, 0, "tool", "z"),
        ],
        *[
            (2, -5, "", ""),
            (2, 1, "tool", "z"),
            (2, 2, "user", "a"),
            (2, 3, "user", "b"),
        ],
        *[(3, 0, "ab", "c"), (4, 0, "a", "bc"), (5, 0, "user", "long" * 10**6)] * 2,
        *[
            (6, 0, "user", "long" * 10**6),
            (None, 0, "user", "nobody's"),
            *long_conv_rows,
        ],
    ]
    turns = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "path", "step", "turns", "depth"
    )
    conv_ids = create_df(spark, "conv_id long", [(0,), (0,), (1,), (None,)])
    expected = reference_trie({0: [], **group_by_conversation(rows)})
    assert_same_rows(queries.build_trie_report(turns, conv_ids), expected)
    assert_same_rows(
        queries.build_trie_report(turns.limit(0), conv_ids),
        reference_trie({0: [], 1: []}),
    )
    assert queries.build_trie_report(turns.limit(0)).isEmpty()


def test_report_matches_reference_on_sample_conversations(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    result = queries.build_trie_report(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert_same_rows(result, reference_trie(group_by_conversation(rows)))
