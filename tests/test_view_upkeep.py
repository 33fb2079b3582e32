"""Tests that materialized views match a full rebuild after each kind of base table write."""

from __future__ import annotations

import pytest

from tablewarden.operators import materialized
from tablewarden.smarthome import JOBS
from tablewarden.smarthome.view_upkeep import LIMIT_CONFLICTS, LIMIT_VIEW, NAME_VIEW
from tablewarden.sources.store import Store
from tests.support import (
    assert_same_rows,
    to_multiset,
    create_df,
    collect_as_dict,
    values,
)


@pytest.mark.parametrize(
    "writes",
    [
        ["view_rename_devices", "account_merge", "account_erasure"],
        ["view_insert_normalize", "stream_delete_cascade"],
    ],
)
def test_views_stay_in_sync_with_base_tables(spark, odd_dir, out_dir, writes):
    JOBS["account_limit_view"](spark, odd_dir, out_dir)
    JOBS["covering_name_lookup"](spark, odd_dir, out_dir)
    for name in writes:
        JOBS[name](spark, odd_dir, out_dir)
        store = Store(spark, out_dir)
        names_df = store.read(NAME_VIEW)
        limits_df = store.read(LIMIT_VIEW.name)
        assert_same_rows(names_df, store.read("device").select(names_df.columns))
        unique_limits = collect_as_dict(limits_df, *LIMIT_VIEW.names)
        conflicts = (
            store.read(LIMIT_CONFLICTS).collect() if LIMIT_CONFLICTS in store else []
        )
        assert_same_rows(
            [*unique_limits.items(), *conflicts],
            store.read("account").select(LIMIT_VIEW.names),
        )
        assert 1 not in to_multiset((row.email,) for row in conflicts).values()


def test_views_are_built_from_the_store_rather_than_the_input(spark, odd_dir, out_dir):
    JOBS["account_erasure"](spark, odd_dir, out_dir)
    store = Store(spark, out_dir)
    expected_limits_df = store.read("account").select(LIMIT_VIEW.names)
    assert_same_rows(
        JOBS["account_limit_view"](spark, odd_dir, out_dir), expected_limits_df
    )
    expected_lookup_df = store.read("device").filter("device_name = 'Device'")[
        "device_type", "powered_by"
    ]
    assert_same_rows(
        JOBS["covering_name_lookup"](spark, odd_dir, out_dir), expected_lookup_df
    )


def test_refresh_expands_duplicate_rows_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(materialized, "COPIES_PER_PIECE", 3)
    view_df = create_df(spark, "name string", [(None,)] * 8 + [("a",)])
    change_rows = [(None, "update_before"), ("b", "update_after"), ("a", "delete")]
    changes_df = create_df(spark, "name string, change_type string", change_rows)
    assert values(materialized.refresh_rows(view_df, changes_df, "copy"), "name") == [
        None
    ] * 7 + ["b"]
