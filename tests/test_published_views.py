"""Tests that views over split tables reflect writes atomically and erasure covers all fragments."""

from __future__ import annotations

from unittest import mock

from tablewarden.operators.mutations import Statement
from tablewarden.smarthome import JOBS, expected_sql
from tablewarden.smarthome.run import Run
from tablewarden.sources import catalog
from tablewarden.sources.published import PublishedStore
from tablewarden.sources.store import Append, Patch, Store
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_inputs,
    collect_as_dict,
    stop_at_commit,
    values,
    work_done,
)

UNION_QUERY = "SELECT id FROM {left} UNION ALL SELECT id FROM {right}"


def publish_table_pair(spark, folder: str, database: str) -> Run:
    run = Run(spark, folder, folder, "pair")
    run.store.commit({"left": spark.range(1), "right": spark.range(1)})
    table_names = {
        side: run.publish(side, database, f"{side}_rows") for side in ("left", "right")
    }
    run.store.publish_view(f"{database}.pair", UNION_QUERY, **table_names)
    return run


def test_multi_table_view_never_exposes_partial_commit(spark, out_dir):
    store = publish_table_pair(spark, out_dir, "whole").store
    observed_states = set()
    original_register = catalog.register_table

    def register_and_record(*args) -> None:
        original_register(*args)
        observed_states.add(tuple(values(spark.table("whole.pair"), "id")))

    with mock.patch.object(catalog, "register_table", register_and_record):
        store.commit(
            {"left": Append(spark.range(1, 2)), "right": Patch("id", spark.range(2, 3))}
        )
    assert observed_states == {(0, 0, 1, 2)} and values(
        spark.table("whole.right_rows"), "id"
    ) == [0, 2]
    assert len(catalog.table_names(spark, "whole")) == 5


def test_catalog_resyncs_after_crash_without_reclaiming_reassigned_names(
    spark, out_dir, tmp_path
):
    store = publish_table_pair(spark, out_dir, "caught").store
    with stop_at_commit(1, after=True):
        store.commit({"left": spark.range(5, 6)})
    assert values(spark.table("caught.pair"), "id") == [0, 0]
    store = PublishedStore(spark, out_dir)
    assert values(spark.table("caught.pair"), "id") == [0, 5]

    publish_table_pair(spark, str(tmp_path / "other"), "caught")
    store.commit({"left": spark.range(6, 7)})
    assert values(spark.table("caught.pair"), "id") == [0, 0]


def test_fragment_views_reflect_later_writes_and_erasures(spark, odd_dir, out_dir):
    JOBS["account_fragments_lifecycle"](spark, odd_dir, out_dir, namespace="later")
    JOBS["device_halves_lifecycle"](spark, odd_dir, out_dir, namespace="later")
    inserted_df = JOBS["fragment_route_insert"](spark, odd_dir, out_dir).filter(
        "status = 'stored'"
    )
    emails = set(values(spark.table("later_com.account_view"), "email"))
    assert set() < set(values(inserted_df, "email")) <= emails
    devices = JOBS["split_device_write_where"](spark, odd_dir, out_dir)
    assert_same_rows(spark.table("later.device_view"), devices)

    store_before = Store(spark, out_dir)
    JOBS["account_erasure"](spark, odd_dir, out_dir)
    for table, column, view, old_values in (
        ("account", "email", "later_ru.account_view", emails),
        ("device", "chip_id", "later.device_view", set(values(devices, "chip_id"))),
    ):
        erased_df = store_before.read(table).exceptAll(
            Store(spark, out_dir).read(table)
        )
        assert (
            old_values
            > set(values(spark.table(view), column))
            == old_values - set(values(erased_df, column))
        )
    assert set(
        values(JOBS["stored_halves_audit"](spark, odd_dir, out_dir), "state")
    ) == {"whole"}

    JOBS["fragment_write_where"](
        spark, odd_dir, out_dir, statements=[Statement("delete")]
    )
    assert spark.table("later_ru.account_view").isEmpty()


def test_audit_detects_devices_missing_a_vertical_fragment(spark, odd_dir, out_dir):
    first_id, second_id, *_ = values(
        JOBS["stored_halves_audit"](spark, odd_dir, out_dir), "device_id"
    )
    store = Store(spark, out_dir)
    deleted_ids = {"info/device": first_id, "parameters/device": second_id}
    store.commit(
        {
            table: store.read(table).filter(f"device_id != {deleted_ids[table]}")
            for table in deleted_ids
        }
    )
    incomplete_df = JOBS["stored_halves_audit"](spark, odd_dir, out_dir).filter(
        "state != 'whole'"
    )
    assert collect_as_dict(incomplete_df, "device_id", "state") == {
        first_id: "parameters_only",
        second_id: "info_only",
    }


def test_split_table_job_resumes_and_retains_no_deleted_rows(spark, odd_dir, out_dir):
    name = "split_views_follow_writes"
    with stop_at_commit(5, after=True):
        JOBS[name](spark, odd_dir, out_dir, namespace="four")
    result_df = JOBS[name](spark, odd_dir, out_dir, namespace="four")
    assert_matches_sql(result_df, expected_sql()[name], odd_dir)
    visible_ids = values(spark.table("four.devices"), "device_id")
    for fragment in ("four_info.device", "four_parameters.device"):
        assert values(spark.table(fragment), "device_id") == visible_ids
    emails = [row["email"] for row in load_inputs(odd_dir)["account"]]
    rejected_emails = values(
        Store(spark, out_dir).read(f"rejects/{name}/insert"), "email"
    )
    assert rejected_emails == sorted(
        email for email in emails if not email.endswith((".ru", ".com"))
    )


def test_rows_read_scale_linearly_with_statement_count(spark, odd_dir, out_dir):
    count = 50
    increment = {"users_count_limit": "users_count_limit + 1"}
    statement = Statement("update", "users_count_limit < 255", increment)
    initial_df = JOBS["fragment_write_where"](spark, odd_dir, out_dir, statements=[])
    limits = collect_as_dict(initial_df, "account_id", "users_count_limit")
    with work_done(spark) as metrics:
        result_df = JOBS["fragment_write_where"](
            spark, odd_dir, out_dir, statements=[statement] * count
        )
    expected = {
        key: None if old is None else min(old + count, 255)
        for key, old in limits.items()
    }
    assert collect_as_dict(result_df, "account_id", "users_count_limit") == expected
    assert metrics["rows_read"] <= 4 * count * len(limits)
