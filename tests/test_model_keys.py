"""Tests that jobs which change or repair keys preserve parent-child relationships."""

from __future__ import annotations

from collections import Counter

import pytest

from tablewarden.errors import StatementRejectedError
from tablewarden.smarthome import JOBS, expected_sql
from tablewarden.smarthome.model import TABLES
from tablewarden.sources.store import Store
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    load_inputs,
    collect_as_dict,
    values,
    write_inputs,
)

SQL = expected_sql()
CHILD_TABLES = [
    "device",
    "account_user",
    "favourite",
    "device_group",
    "group_device",
    "plus_upgrade",
]
ORPHAN = "no parent"


def read_stored_rows(store: Store, *table_names: str) -> dict[str, list[dict]]:
    return {name: store.read(name).toArrow().to_pylist() for name in table_names}


def count_by_natural_keys(
    rows: list[dict], columns: list[str], parents: dict[str, list]
) -> Counter:
    """Count rows after mapping each account ID to its email and each device ID to its chip ID."""
    key_maps = {
        "account_id": {None: None}
        | {a["account_id"]: a["email"] for a in parents["account"]},
        "device_id": {None: None}
        | {d["device_id"]: d["chip_id"] for d in parents["device"]},
    }
    return Counter(
        tuple(
            key_maps[c].get(row[c], ORPHAN) if c in key_maps else row[c]
            for c in columns
        )
        for row in rows
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_migration",
        "reload_and_publish_views",
        "rekey_accounts",
        "model_rekey_cascade",
    ],
)
def test_child_rows_keep_their_parent_or_are_quarantined(spark, odd_dir, out_dir, name):
    JOBS[name](spark, odd_dir, out_dir)
    assert_matches_sql(JOBS[name](spark, odd_dir, out_dir), SQL[name], odd_dir)
    store = Store(spark, out_dir)
    before = load_inputs(odd_dir)
    after = read_stored_rows(store, "account", *CHILD_TABLES)
    assert collect_as_dict(store.read("account"), "email", "account_id").items() - {
        (row["email"], row["account_id"]) for row in before["account"]
    }
    for table in CHILD_TABLES:
        columns = TABLES[table].names
        quarantine = f"rejects/{name}/{table}"
        retained = count_by_natural_keys(after[table], columns, after)
        rejected = count_by_natural_keys(
            read_stored_rows(store, quarantine)[quarantine], columns, before
        )
        assert retained and retained + rejected == count_by_natural_keys(
            before[table], columns, before
        )


def test_key_map_swaps_keys_idempotently_and_rejects_duplicates(
    spark, tmp_path, out_dir
):
    input_dir = write_inputs(
        tmp_path / "in",
        account=[{"account_id": key, "email": f"u{key}"} for key in (1, 2, 3)],
        account_user=[{"user_id": key, "account_id": key} for key in (1, 2, 3, 4)],
    )

    def rekey(*pairs: tuple) -> dict:
        key_map = create_df(spark, "old bigint, new bigint", pairs)
        JOBS["model_rekey_cascade"](spark, input_dir, out_dir, account_map=key_map)
        return collect_as_dict(
            Store(spark, out_dir).read("account_user"), "user_id", "account_id"
        )

    for pairs in ([(1, 3)], [(1, 8), (1, 9)]):
        with pytest.raises(StatementRejectedError, match="duplicate"):
            rekey(*pairs)
    assert rekey((1, 2), (2, 1)) == rekey((2, 1), (1, 2)) == {1: 2, 2: 1, 3: 3}


def test_repaired_keys_are_unique_and_row_counts_reconcile(spark, odd_dir, out_dir):
    JOBS["model_key_repair"](spark, odd_dir, out_dir)
    store = Store(spark, out_dir)
    inputs = load_inputs(odd_dir)
    assert JOBS["model_key_violations"](spark, out_dir).isEmpty()
    for table in CHILD_TABLES[1:]:
        removed_count = sum(
            values(store.read(f"rejects/model_key_repair/{table}"), "row_count")
        )
        assert store.read(table).count() + removed_count == len(inputs[table])
    group_ids = set(values(store.read("device_group"), "group_id"))
    removed_ids = {row["group_id"] for row in inputs["device_group"]} - group_ids
    assert removed_ids and removed_ids.isdisjoint(
        values(store.read("group_device"), "group_id")
    )

    assert set(
        values(JOBS["model_key_repair"](spark, odd_dir, out_dir), "merged_rows")
    ) == {1}
    assert all(
        to_multiset(Store(spark, out_dir).read(t)) == to_multiset(store.read(t))
        for t in CHILD_TABLES[1:]
    )
