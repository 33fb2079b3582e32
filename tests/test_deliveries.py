"""Tests that batch boundaries don't affect a transaction feed's output. Chip IDs are synthetic."""

from __future__ import annotations

import random

import pytest

from tablewarden.smarthome import JOBS
from tablewarden.sources.store import Store
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    values,
    write_inputs,
)


def make_change_feed(*statements: tuple) -> list[dict]:
    """Build change records from (txn_id, op[, chip_id]) tuples, with seq starting at 1."""
    return [
        {
            "seq": seq,
            "device_type": 1,
            **dict(zip(("txn_id", "op", "chip_id"), statement)),
        }
        for seq, statement in enumerate(statements, 1)
    ]


def test_first_insert_wins_chip_id_conflict_even_if_committed_last(
    spark, out_dir, tmp_path
):
    first_batch = [(1, "insert", "A"), (2, "insert", "A"), (2, "commit")]
    feed = make_change_feed(
        *first_batch, (1, "commit"), (2, "insert", "B"), (2, "commit")
    )
    statuses = []
    for batch_id, batch in enumerate([feed[:3], feed[3:]]):
        input_dir = write_inputs(tmp_path / str(batch_id), device_change=batch)
        outcomes_df = JOBS["transaction_identity_keys"](spark, input_dir, out_dir)
        statuses.append(collect_as_dict(outcomes_df, "device_id", "status"))
    assert statuses == [{1: "open", 2: "stored"}, {1: "stored", 2: "duplicate"}]
    store = Store(spark, out_dir)
    assert collect_as_dict(store.read("device"), "device_id", "chip_id") == {1: "A"}
    assert values(store.read("rejects/transaction_identity_keys"), "seq") == [2]


def test_full_replay_applies_multi_batch_transaction_atomically(
    spark, out_dir, tmp_path
):
    feed = make_change_feed((1, "insert", "A"), (1, "insert", "B"), (1, "commit"))
    for batch, expected_chip_ids in ((feed[:1], []), (feed[1:], ["A", "B"])):
        input_dir = write_inputs(tmp_path / str(len(batch)), device_change=batch)
        JOBS["full_write_replay"](spark, input_dir, out_dir)
        assert (
            values(Store(spark, out_dir).read("device"), "chip_id") == expected_chip_ids
        )


def test_redelivered_key_changes_in_new_batch_are_ignored(spark, out_dir, tmp_path):
    changes = [
        {"seq": seq, "op": "update", "assigned": ["account_id"], "account_id": old_id}
        | {"new_account_id": new_id}
        for seq, (old_id, new_id) in enumerate([(1, 2), (2, 3), (7, 8)])
    ]
    accounts = [{"account_id": key, "email": f"{key}.ru"} for key in (1, 7)]
    for n in (2, 3):
        input_dir = write_inputs(
            tmp_path / str(n), account=accounts, account_change=changes[:n]
        )
        JOBS["rekey_accounts"](spark, input_dir, out_dir)
    stored_df = Store(spark, out_dir).read("account").select("account_id", "email")
    assert_same_rows(stored_df, [(2, "1.ru"), (8, "7.ru")])
