"""Scenario tests that apply statements sequentially and check hand-computed results.

All emails and chip IDs are synthetic.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.operators import (
    mutations,
    referential,
    screening,
    snapshots,
    transactions,
)
from tablewarden.operators.defaults import fill_absent
from tablewarden.operators.keys import assign_keys
from tablewarden.operators.relational import with_child_counts
from tablewarden.smarthome import model
from tablewarden.smarthome.model import ACCOUNT, ACCOUNT_DEVICES, DEVICE, DEVICE_OWNER
from tablewarden.smarthome.quotas import LINKED_VIEW, admit_requests
from tablewarden.sources.literals import from_rows
from tablewarden.sources.store import Append, Store
from tests.support import assert_same_rows, create_df, collect_as_dict, values

REQUEST_SCHEMA = (
    "seq bigint, email string, chip_id string, device_name string, device_type int"
)


@pytest.fixture
def accounts(spark):
    rows = [
        (key, f"{name}@example.com")
        for key, name in enumerate(["ada", "bo", "cy", "di"], 1)
    ]
    return fill_absent(
        from_rows(spark, ACCOUNT, rows, ["account_id", "email"]), ACCOUNT
    )


@pytest.fixture
def devices(spark):
    """Return devices built from two insert batches, the second of which omits device_name."""
    columns = ["chip_id", "device_type", "account_id"]
    named_rows = [("A1", 1, 2, "radio"), ("A2", 2, 2, "lamp"), ("A3", 3, 3, "fan")]
    first_df = from_rows(spark, DEVICE, named_rows, [*columns, "device_name"])
    second_df = from_rows(
        spark, DEVICE, [("B1", 1, 3), ("B2", 2, 4), ("B3", 3, 4)], columns
    )
    first_df, last_key = assign_keys(
        fill_absent(first_df, DEVICE), "device_id", "chip_id"
    )
    second_df, last_key = assign_keys(
        fill_absent(second_df, DEVICE), "device_id", "chip_id", last_key
    )
    assert last_key == 6
    return DEVICE.conform(first_df.unionByName(second_df))


def test_sequential_deletes_with_each_referential_action(spark, accounts, devices):
    def delete_account(tables, account_id, action):
        keys_df = create_df(spark, "account_id bigint", [(account_id,)])
        return referential.delete_parents(*tables, DEVICE_OWNER, keys_df, action)

    with pytest.raises(StatementRejectedError):
        delete_account((accounts, devices), 4, "no_action")
    tables = delete_account((accounts, devices), 3, "cascade")
    tables = delete_account(delete_account(tables, 4, "set_null"), 2, "set_default")
    assert values(tables.parents, "account_id") == [1]
    assert collect_as_dict(tables.children, "device_id", "account_id") == {
        1: 1,
        2: 1,
        5: None,
        6: None,
    }


def test_table_rules_followed_by_view_writes(spark, accounts, devices):
    delete_result = mutations.delete(
        model.number_default_names(devices), F.col("device_type") == 2
    )
    audit_df = model.build_deletion_audit(delete_result.deleted, "gone: ")
    assert values(audit_df, "message") == ["gone: Device 5", "gone: lamp"]

    requesters = ["cy", "eve", "flo", "eve"]
    rows = [
        (seq, f"{name}@example.com", f"C{seq}", "new", 2)
        for seq, name in enumerate(requesters)
    ]
    last_keys = {"account": 4, "device": 6}
    inserted = ACCOUNT_DEVICES.insert(
        accounts, create_df(spark, REQUEST_SCHEMA, rows), "seq", last_keys
    )
    accounts = accounts.unionByName(inserted.parents)
    devices = delete_result.rows.unionByName(inserted.children)

    email = F.col("email")
    devices = ACCOUNT_DEVICES.delete(accounts, devices, email == "cy@example.com").rows
    update_args = email == "di@example.com", {"device_name": "pet"}
    devices = ACCOUNT_DEVICES.update(accounts, devices, *update_args).rows
    expected_names = {1: "radio", 6: "pet", 8: "new", 9: "new", 10: "new"}
    assert collect_as_dict(devices, "device_id", "device_name") == expected_names
    counts_df = with_child_counts(accounts, devices, "account_id", "n")
    assert collect_as_dict(counts_df, "account_id", "n") == {
        1: 0,
        2: 1,
        3: 0,
        4: 1,
        5: 2,
        6: 1,
    }


def test_snapshot_prevents_non_repeatable_and_phantom_reads(spark, devices, out_dir):
    store = Store(spark, out_dir)
    store.commit({"device": devices})
    snapshot_df = store.read("device")

    def rename_device(tables):
        update_args = F.col("device_id") == 1, {"device_name": "mine"}
        return {"device": mutations.update(tables["device"], *update_args).rows}

    def roll_back(tables):
        raise StatementRejectedError("rollback", "The sender thought better of it.")

    with pytest.raises(StatementRejectedError):
        store.commit(
            transactions.apply_batch(
                {"device": snapshot_df}, [rename_device, roll_back]
            )
        )
    assert snapshots.diff(snapshot_df, store.read("device"), "device_id").isEmpty()

    store.commit(transactions.apply_batch({"device": snapshot_df}, [rename_device]))
    new_device_df = from_rows(
        spark, DEVICE, [(7, "C1", 1)], ["device_id", "chip_id", "device_type"]
    )
    store.commit(
        {
            "device": Append(
                mutations.insert(store.read("device"), new_device_df, DEVICE).inserted
            )
        }
    )
    diff_df = snapshots.diff(snapshot_df, store.read("device"), "device_id")
    summary_df = diff_df.select(
        "device_id", "change_type", F.array_join("changed_columns", ",")
    )
    assert_same_rows(summary_df, [(1, "changed", "device_name"), (7, "added", None)])


def test_quota_usage_accumulates_across_inserts_and_is_released_on_delete(spark):
    view = LINKED_VIEW
    accounts, devices = from_rows(spark, view.parent, []), from_rows(
        spark, view.child, []
    )
    last_keys = {view.parent.name: 0, view.child.name: 0}

    def submit_requests(start_seq, requesters):
        rows = [
            (seq, name, f"C{seq}", "x", seq % 3 + 1)
            for seq, name in enumerate(requesters, start_seq)
        ]
        result = admit_requests(
            view, accounts, devices, create_df(spark, REQUEST_SCHEMA, rows), last_keys
        )
        last_keys.update(result.last_keys)
        rejected_seqs = values(screening.rejected(result.verdicts), "seq")
        return (
            accounts.union(result.parents),
            devices.union(result.children),
            rejected_seqs,
        )

    accounts, devices, rejected_seqs = submit_requests(1, "aaabcb")
    assert rejected_seqs == []
    accounts, devices, rejected_seqs = submit_requests(7, "aaa")
    assert rejected_seqs == [9]
    devices = view.delete(accounts, devices, F.col("device_type") == 1).rows
    accounts, devices, rejected_seqs = submit_requests(10, "aa")
    assert rejected_seqs == [11]
    assert collect_as_dict(accounts, "email", "account_id") == {"a": 1, "b": 2, "c": 3}
    assert values(devices, "device_id") == [1, 2, 4, 5, 7, 8, 9]
