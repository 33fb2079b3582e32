"""Tests for replaying all feeds against the full data model, including a mid-run restart."""

from __future__ import annotations

import math

import pytest

from tablewarden.operators import claims
from tablewarden.plans.staging import compact_files
from tablewarden.smarthome.full_replay import full_write_replay
from tablewarden.smarthome.inputs import FEED_SCHEMAS
from tablewarden.smarthome.model import ACCOUNT_DEVICES, BUSINESS_DAY, TABLES
from tablewarden.smarthome.onboarding import get_known_senders
from tablewarden.smarthome.run import Run
from tablewarden.sources.literals import from_rows
from tablewarden.sources.store import Store
from tests import sequential
from tests.support import (
    assert_same_rows,
    create_df,
    load_inputs,
    collect_as_dict,
    stop_at_commit,
    values,
    work_done,
    write_inputs,
)


@pytest.fixture
def patched_tables(no_broadcast, monkeypatch):
    """Treat small tables as large and disable patch compaction regardless of patch size."""
    monkeypatch.setattr("tablewarden.sources.store.PATCH_SHARE", math.inf)


@pytest.mark.parametrize(
    ("tables", "large"), [("sample", False), ("odd", False), ("odd", True)]
)
def test_restarted_replay_matches_sequential_reference(
    spark, request, out_dir, tables, large
):
    data_dir = request.getfixturevalue(f"{tables}_dir")
    if large:
        request.getfixturevalue("patched_tables")
    with stop_at_commit(4):
        full_write_replay(spark, data_dir, out_dir)
    outcomes_df = full_write_replay(spark, data_dir, out_dir)
    inputs = load_inputs(data_dir)
    store = Store(spark, out_dir)
    expected = sequential.FullReplay(inputs)

    expected_writes = {
        (feed, row.get("seq", row.get("line_id")))
        for feed in FEED_SCHEMAS
        for row in inputs[feed]
        if row.get("op") not in ("commit", "rollback")
    }
    assert_same_rows(outcomes_df.select("feed", "position"), expected_writes)
    applied_df = outcomes_df.filter("status = 'applied'")
    assert_same_rows(applied_df.select("feed", "position"), expected.applied)
    assert_same_rows(outcomes_df.filter("reason IS NULL"), applied_df)

    for name, rows, columns in (
        ("device", expected.devices, sequential.DEVICE_COLUMNS),
        ("account", expected.accounts, ["account_id", "email", *sequential.LIMITS]),
    ):
        expected_rows = [[row[column] for column in columns] for row in rows.values()]
        assert_same_rows(store.read(name).select(columns), expected_rows)
    assert values(store.read("device_audit"), "device_id") == sorted(
        expected.deleted_devices
    )

    user_ids = {row["user_id"] for row in inputs["app_user"]}
    senders = {
        row["seq"]: (row["user_id"], row["login_date"])
        for row in inputs["write_sender"]
        if row["user_id"] in user_ids and row["login_date"]
    }
    requests = sequential.deduplicate_and_sort(inputs["device_request"])
    accepted = [
        row for row in requests if ("device_request", row["seq"]) in expected.applied
    ]
    first_seqs = {row["email"]: row["seq"] for row in reversed(accepted)}
    for account in store.read("account").collect():
        reference = expected.accounts[account.account_id]
        if "creator_id" not in reference:
            sender = senders.get(
                reference.get("seq", first_seqs.get(account.email)), (None, None)
            )
            assert (account.creator_id, account.last_login_date) == sender

    deleted = {
        "account_id": expected.deleted_accounts,
        "device_id": expected.deleted_devices,
    }
    groups = [
        row
        for row in inputs["device_group"]
        if row["account_id"] in deleted["account_id"]
    ]
    deleted["group_id"] = {row["group_id"] for row in groups}
    for name in (
        "account_user",
        "favourite",
        "device_group",
        "group_device",
        "plus_upgrade",
    ):
        remaining = [
            r for r in inputs[name] if not any(r.get(k) in deleted[k] for k in deleted)
        ]
        assert_same_rows(store.read(name), [row.values() for row in remaining])


@pytest.mark.parametrize("few_claims", [0, claims.FEW_CLAIMS])
def test_deleted_keys_can_be_reused(spark, tmp_path, out_dir, monkeypatch, few_claims):
    monkeypatch.setattr(claims, "FEW_CLAIMS", few_claims)
    # The emails and chip IDs are synthetic.
    account_changes = [
        ("delete", 7, None, "skipped"),
        ("insert", 7, "seven.ru", "applied"),
        ("insert", 8, "two.ru", "refused"),
        ("delete", 2, None, "applied"),
        ("insert", 2, "other.ru", "applied"),
        ("insert", None, "two.ru", "applied"),
    ]
    transactions = [
        ([("insert", 5, "A")], "refused"),
        ([("delete", 1, None), ("insert", 6, "B")], "refused"),
        ([("insert", 5, "A")], "refused"),
        ([("delete", 1, None), ("insert", 1, "C")], "applied"),
        ([("insert", None, "A"), ("delete", 1, None)], "applied"),
        ([("insert", 1, "C")], "applied"),
    ]
    statements = [
        {
            "txn_id": txn,
            "op": op,
            "device_id": key,
            "chip_id": chip,
            "device_type": 1,
            "is": status,
        }
        for txn, (writes, status) in enumerate(transactions)
        for op, key, chip in [*writes, ("commit", None, None)]
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        account=[{"account_id": 2, "email": "two.ru"}],
        device=[{"device_id": 1, "chip_id": "A"}, {"device_id": 2, "chip_id": "B"}],
        account_change=[
            {
                "seq": seq,
                "op": op,
                "account_id": key,
                "email": email,
                "fk_action": "cascade",
            }
            for seq, (op, key, email, _) in enumerate(account_changes)
        ],
        device_change=[{"seq": seq, **row} for seq, row in enumerate(statements, 100)],
    )
    expected = {seq: row[-1] for seq, row in enumerate(account_changes)}
    expected |= {
        seq: row["is"]
        for seq, row in enumerate(statements, 100)
        if row["op"] != "commit"
    }
    assert (
        collect_as_dict(
            full_write_replay(spark, input_dir, out_dir), "position", "status"
        )
        == expected
    )

    store = Store(spark, out_dir)
    expected_emails = {2: "other.ru", 7: "seven.ru", 9: "two.ru"}
    assert (
        collect_as_dict(store.read("account"), "account_id", "email") == expected_emails
    )
    assert collect_as_dict(store.read("device"), "device_id", "chip_id") == {
        1: "C",
        2: "B",
        7: "A",
    }
    audit_df = store.read("device_audit").select("device_id", "chip_id")
    assert_same_rows(audit_df, [(1, "A"), (1, "C")])


def test_large_tables_are_rewritten_only_when_link_rows_are_deleted(
    spark, tmp_path, out_dir, patched_tables
):
    # The emails and chip IDs are synthetic.
    input_dir = write_inputs(
        tmp_path / "in",
        account=[{"account_id": key, "email": f"{key}.ru"} for key in (1, 2, 3)],
        device=[
            {"device_id": key, "chip_id": f"C{key}", "account_id": key}
            for key in (1, 2, 3)
        ],
        account_user=[{"user_id": 1, "account_id": 1}],
        group_device=[{"group_id": 1, "device_id": 1}],
        favourite=[{"user_id": 1, "device_id": key} for key in (1, 2)],
        account_change=[
            {"seq": 1, "op": "delete", "account_id": 2, "fk_action": "cascade"},
            {"seq": 2, "op": "delete", "account_id": 3, "fk_action": "set_default"},
        ],
    )
    full_write_replay(spark, input_dir, out_dir)

    store = Store(spark, out_dir)
    reused_files = {
        path.rpartition("/")[2] for path in store.paths if input_dir in path
    }
    assert reused_files == {f"{name}.parquet" for name in TABLES if name != "favourite"}
    assert values(store.read("account"), "account_id") == [1]
    assert collect_as_dict(store.read("device"), "device_id", "account_id") == {
        1: 1,
        3: 1,
    }
    assert values(store.read("favourite"), "device_id") == [1]


def test_user_lookup_is_limited_to_requested_writes(spark, tmp_path, no_broadcast):
    senders = [
        {"seq": n, "user_id": n % 2, "login_date": BUSINESS_DAY} for n in range(5000)
    ]
    input_dir = write_inputs(tmp_path, write_sender=senders, app_user=[{"user_id": 1}])
    writes_df = create_df(spark, "seq bigint", [(3,), (4,), (-1,)])
    with work_done(spark) as metrics:
        assert values(
            get_known_senders(Run(spark, input_dir, None, "signing"), writes_df), "seq"
        ) == [3]
    assert metrics["shuffled_rows"] < 1.1 * len(senders)


def test_narrow_insert_stages_only_device_columns_as_zstd_parquet(spark):
    # The email and chip ID are synthetic.
    requests_df = create_df(
        spark, "seq bigint, email string, chip_id string", [(7, "a.ru", "A")]
    )
    accounts_df = from_rows(spark, TABLES["account"], [])
    last_keys = {"account": 3, "device": 5}
    with compact_files(spark):
        result = ACCOUNT_DEVICES.insert(
            accounts_df, requests_df, "seq", last_keys, narrow=True
        )
    assert result.accepted.columns == ["seq", "chip_id", "account_id", "device_id"]
    assert_same_rows(result.accepted, [(7, "A", 4, 6)])
    assert collect_as_dict(result.parents, "account_id", "email") == {4: "a.ru"}
    assert all(path.endswith(".zstd.parquet") for path in result.accepted.inputFiles())
