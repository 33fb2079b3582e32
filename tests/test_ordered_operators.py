"""Compare operators that depend on ordering or long dependency chains with sequential references."""

from __future__ import annotations

import random
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewarden.operators import graphs
from tablewarden.operators.all_or_nothing import reject_whole_transactions
from tablewarden.operators.claims import FEW_CLAIMS, find_rejected_claimants
from tablewarden.operators.quota import admit_with_quota_changes, filter_within_quota
from tablewarden.operators.replay import StatementEffects, replay
from tablewarden.smarthome.model import DEVICE
from tests import sequential
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    get_physical_plan,
    count_staged_rows,
    values,
    work_done,
)

pytestmark = pytest.mark.usefixtures("no_shortcut_for_few_claims")

STATEMENTS = st.lists(
    st.tuples(
        st.sampled_from(["insert", "update", "delete"]),
        st.sampled_from([None, 1, 2, 3]),
        st.lists(st.sampled_from(["device_name", "description", "other"]), unique=True),
        st.sampled_from([None, "", "a", "b"]),
        st.sampled_from([None, "", "c"]),
    ),
    max_size=25,
)


@settings(max_examples=20, deadline=None, derandomize=True, database=None)
@given(STATEMENTS)
def test_replay_matches_sequential_execution(spark, statements):
    columns = ["device_id", "device_name", "description"]
    initial_rows = [(1, "one", None), (2, None, "two")]
    rows = [(seq, *statement) for seq, statement in enumerate(statements)]
    ddl = "seq bigint, op string, device_id bigint, assigned array<string>, "
    feed = create_df(
        spark, ddl + "device_name string, description string", rows[::-1] + rows[:3]
    )

    devices = {row[0]: dict(zip(columns, row)) for row in initial_rows}
    for row in rows:
        statement = dict.fromkeys(DEVICE.names) | dict(zip(feed.columns, row))
        sequential.run_statement(devices, statement)

    target_df = create_df(spark, DEVICE.only(*columns).schema, initial_rows)
    result = replay(
        target_df, feed, "device_id", StatementEffects.standard(columns[1:])
    )
    assert_same_rows(
        result.rows, [[device[name] for name in columns] for device in devices.values()]
    )


def test_replay_broadcasts_small_feed_against_large_table(spark):
    target_df = spark.range(2_000_000).selectExpr("id", "id AS value")
    statements = [
        ("delete", 1),
        ("update", 2),
        ("insert", 3),
        ("insert", -1),
        ("update", -2),
    ]
    rows = [(seq, op, key, ["value"], -7) for seq, (op, key) in enumerate(statements)]
    feed = create_df(
        spark, "seq int, op string, id bigint, assigned array<string>, value int", rows
    )
    result = replay(target_df, feed, "id", StatementEffects.standard(["value"])).rows
    assert "FullOuter" not in get_physical_plan(result)
    assert_same_rows(result.filter("id < 4"), [(-1, -7), (0, 0), (2, -7), (3, 3)])
    assert result.count() == 2_000_000


def test_requests_above_max_quota_are_filtered_before_shuffle(spark):
    requests = spark.range(30_000, numPartitions=20).selectExpr(
        "id AS seq", "id % 3 AS owner"
    )
    usage = create_df(
        spark, "owner bigint, held bigint, quota int", [(0, 10, 2000), (1, 0, None)]
    )
    admitted = filter_within_quota(requests, usage, "owner", "seq", default_limit=2)
    assert "2000, Partial" in get_physical_plan(admitted)
    assert values(admitted, "seq") == sorted([2, 5, *range(0, 3 * 1990, 3)])


def assert_quota_is_exact(spark, events: int) -> None:
    rng = random.Random(3)
    used = {"busy": 40, "calm": 1, "new": 0}
    quotas = {"busy": 41, "calm": None, "new": 5}
    usage = [(owner, used[owner], quotas[owner]) for owner in ("busy", "calm")]
    requests = []
    releases = []
    changes = []
    expected = []
    for seq in range(events):
        owner, random_value = rng.choices(list(used), [8, 1, 1])[0], rng.random()
        if random_value < 0.6 or owner == "new":
            admitted = quotas[owner] is not None and used[owner] < quotas[owner]
            requests.append((owner, seq))
            expected.append((seq, owner, used[owner], quotas[owner], admitted))
            used[owner] += admitted
        elif random_value < 0.7:
            releases.append((owner, seq))
            used[owner] -= 1
        else:
            quotas[owner] = rng.choice(
                [None, -1, 2**31 - 1, used[owner] + 1, used[owner] + 2, 45]
            )
            changes.append((owner, seq, quotas[owner]))

    decisions = admit_with_quota_changes(
        create_df(spark, "owner string, seq bigint", requests),
        create_df(spark, "owner string, held bigint, quota int", usage),
        create_df(spark, "owner string, seq bigint", releases),
        create_df(spark, "owner string, seq bigint, quota int", changes),
        "owner",
        default_limit=5,
    )
    assert_same_rows(decisions, expected)


def test_quota_with_many_changes_is_exact_and_staging_scales_linearly(spark):
    trials = [
        partial(assert_quota_is_exact, spark, events) for events in (40_000, 80_000)
    ]
    small_count, large_count = (count_staged_rows(spark, trial) for trial in trials)
    assert large_count <= 2.02 * small_count


def test_move_chains_resolve_only_forward_in_time(spark):
    chain = [(100 + step, 1000 + step, 1001 + step) for step in range(300)]
    edge_cases = [(1, 1, 2), (2, 2, 2), (3, 2, 1), (4, 5, 6), (5, 4, 5)]
    moves = create_df(
        spark, "at bigint, source bigint, target bigint", chain + edge_cases
    )
    resolved = graphs.resolve_move_chains(moves)
    expected = [(1, 1, 3, 3), (2, 1, 2, 3), (5, 6, 1, 4), (4, 5, 1, 5)]
    expected += [(1000 + step, 1300, 300 - step, 399) for step in range(300)]
    assert_same_rows(resolved.select("source", "target", "hops", "last_at"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(2000)]
    edges += [(3000, leaf) for leaf in range(3001, 4000)]
    edges += [tuple(rng.sample(range(5000, 6000), 2)) for _ in range(500)]
    result = graphs.connected_components(
        create_df(spark, "a bigint, b bigint", [*edges, (-1, -1)])
    )
    labels = collect_as_dict(result, "node", "label")
    components = sequential.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert labels.keys() == components.keys()
    assert all(labels[node] in component for node, component in components.items())
    assert all(labels[left] == labels[right] for left, right in edges)


def test_rejected_claimants_do_not_block_others_and_staging_scales_linearly(spark):
    def check_conflict_chain(length: int) -> None:
        claims = [(i, i + offset) for i in range(length) for offset in range(3)]
        rejected = find_rejected_claimants(
            create_df(spark, "claimant bigint, item bigint", claims)
        )
        assert values(rejected, "claimant") == [i for i in range(length) if i % 3]

    small_count, large_count = (
        count_staged_rows(spark, partial(check_conflict_chain, length))
        for length in (4000, 8000)
    )
    assert large_count <= 2.02 * small_count


@pytest.mark.parametrize("few_claims", [0, FEW_CLAIMS])
def test_transactions_reusing_unique_values_match_reference(
    spark, monkeypatch, few_claims
):
    monkeypatch.setattr("tablewarden.operators.claims.FEW_CLAIMS", few_claims)
    rng = random.Random(4)
    initial_state = {key: key for key in range(0, 400, 3)}
    state = dict(initial_state)
    statements = []
    rejected = []
    for txn in range(3000):
        txn_state = dict(state)
        is_valid = True
        range_start = 10 * rng.randrange(40)
        for _ in range(rng.randint(1, 3)):
            op = rng.choice(["insert", "delete"])
            key, chip_id = range_start + rng.randrange(10), range_start + rng.randrange(
                10
            )
            statements.append((txn, len(statements), op, key, chip_id))
            if op == "delete":
                txn_state.pop(key, None)
            else:
                is_valid &= key not in txn_state and chip_id not in txn_state.values()
                txn_state[key] = chip_id
        state, rejected = (
            (txn_state, rejected) if is_valid else (state, [*rejected, txn])
        )

    feed = create_df(
        spark, "txn bigint, seq bigint, op string, id bigint, chip bigint", statements
    )
    existing_df = create_df(spark, "id bigint, chip bigint", initial_state.items())
    result = reject_whole_transactions(feed, "txn", ["id", "chip"], existing_df)
    assert (
        values(result.filter("reason IS NOT NULL").select("txn").distinct(), "txn")
        == rejected
    )


def test_quota_by_seq_matches_baseline_and_reduces_shuffle_for_long_keys(spark):
    rng = random.Random(4)
    owners = [rng.randbytes(100).hex() for _ in range(1500)]
    events = [(rng.choice([owners[0], rng.choice(owners)]), seq) for seq in range(4000)]
    inputs = (
        create_df(spark, "owner string, seq bigint", events),
        create_df(
            spark,
            "owner string, held bigint, quota int",
            [(o, 1, 2) for o in owners[::2]],
        ),
        create_df(spark, "owner string, seq bigint", events[::13]),
        create_df(
            spark,
            "owner string, seq bigint, quota int",
            [(*e, e[1] % 4) for e in events[::17]],
        ),
    )
    with work_done(spark) as baseline_metrics:
        expected = admit_with_quota_changes(*inputs, "owner", 1).drop("owner").collect()
    with work_done(spark) as metrics:
        assert_same_rows(
            admit_with_quota_changes(*inputs, "owner", 1, by_seq=True), expected
        )
    assert metrics["shuffled_bytes"] < 0.7 * baseline_metrics["shuffled_bytes"]
