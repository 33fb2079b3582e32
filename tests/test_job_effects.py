"""Tests for job side effects: tables, rejected rows, counters and catalog entries.

All emails and chip IDs are synthetic.
"""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewarden import cli
from tablewarden.errors import StatementRejectedError
from tablewarden.smarthome import JOBS, expected_sql
from tablewarden.smarthome.inputs import input_path
from tablewarden.sources.store import Store
from tests import sequential
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_multiset,
    load_inputs,
    collect_as_dict,
    get_physical_plan,
    stop_at_commit,
    values,
    work_done,
    write_input,
    write_inputs,
)

SQL = expected_sql()


def make_import_line(line_id: int, chip_id: str, **overrides) -> dict:
    return {
        "line_id": line_id,
        "batch_id": 1,
        "chip_id": chip_id,
        "device_type": 2,
        **overrides,
    }


def account(account_id: int) -> dict:
    return {
        "account_id": account_id,
        "email": f"u{account_id}@example.ru",
        "devices_limit": 1,
    }


@pytest.mark.parametrize(
    "name",
    [
        "account_merge",
        "account_onboarding",
        "device_upsert_by_chip",
        "quota_admission",
        "stored_views_follow_writes",
        "transaction_identity_keys",
        "transaction_replay",
        "view_insert_normalize",
    ],
)
def test_feed_redelivery_is_idempotent(spark, odd_dir, out_dir, tmp_path, name):
    JOBS[name](spark, odd_dir, out_dir)
    before = Store(spark, out_dir)
    JOBS[name](spark, write_inputs(tmp_path / "again", **load_inputs(odd_dir)), out_dir)
    for table in ("account", "device"):
        assert_same_rows(Store(spark, out_dir).read(table), before.read(table))


@pytest.mark.parametrize("name", ["account_merge", "account_limit_view_refresh"])
def test_handles_overlapping_feed_batches(spark, odd_dir, out_dir, tmp_path, name):
    inputs = load_inputs(odd_dir)
    feed = sequential.deduplicate_and_sort(inputs["account_change"])
    first_dir = write_inputs(
        tmp_path / "1", account=inputs["account"], account_change=feed[:120]
    )
    second_dir = write_inputs(tmp_path / "2", account_change=feed[80:])
    JOBS[name](spark, first_dir, out_dir)
    assert_matches_sql(JOBS[name](spark, second_dir, out_dir), SQL[name], odd_dir)


def test_partially_initialized_store_picks_up_missing_tables(
    spark, odd_dir, out_dir, tmp_path
):
    for name in ("device_import", "app_user"):
        write_input(input_path(tmp_path, name), name, load_inputs(odd_dir)[name])
    JOBS["device_load_identity"](spark, str(tmp_path), out_dir)
    name = "quota_admission"
    assert_matches_sql(JOBS[name](spark, odd_dir, out_dir), SQL[name], odd_dir)


def test_load_stores_or_quarantines_every_line(spark, odd_dir, out_dir):
    result = JOBS["device_load_identity"](spark, odd_dir, out_dir)
    store = Store(spark, out_dir)
    loaded = result.filter("status = 'loaded'")
    assert_same_rows(store.read("identity_device"), loaded.drop("line_id", "status"))
    assert store.counter("last_key/identity_device") == loaded.count()
    rejects = store.read("rejects/device_load_identity")
    assert values(rejects, "line_id") == values(result.exceptAll(loaded), "line_id")
    assert {"chip_id_unique", "device_name_length"} <= set(values(rejects, "reason"))


def test_uuid_load_matches_identity_load_and_has_stable_keys(spark, data_dir, out_dir):
    result = JOBS["device_load_uuid"](spark, data_dir, out_dir)
    columns = "chip_id, line_id, device_name, device_type::SMALLINT AS device_type, powered_by"
    loaded_sql = (
        f"SELECT {columns} FROM ({SQL['device_load_identity']}) WHERE status = 'loaded'"
    )
    assert_matches_sql(result.drop("device_id"), loaded_sql, data_dir)
    keys = collect_as_dict(result, "device_id", "line_id")
    assert all(str(uuid.UUID(key)) == key for key in keys)
    assert (
        collect_as_dict(
            Store(spark, out_dir).read("uuid_device"), "device_id", "line_id"
        )
        == keys
    )


def test_sequence_continues_after_table_is_replaced(spark, tmp_path, out_dir):
    for delivery, chip_ids in enumerate([["A", "rejected"], ["B"]]):
        lines = [
            make_import_line(n, chip_id, omitted=["device_id"])
            for n, chip_id in enumerate(chip_ids)
        ]
        input_dir = write_inputs(tmp_path / str(delivery), device_import=lines)
        JOBS["device_load_sequence"](spark, input_dir, out_dir)
    loaded = Store(spark, out_dir).read("sequence_device")
    assert collect_as_dict(loaded, "chip_id", "device_id") == {"B": 3}


def test_deleted_key_is_never_reused(spark, tmp_path, out_dir):
    first_dir = write_inputs(
        tmp_path / "1",
        account=[account(1)],
        device=[{"device_id": 7, "chip_id": "A", "device_type": 1}],
        device_change=[{"seq": 1, "txn_id": 1, "op": "delete", "device_id": 7}],
        device_import=[make_import_line(1, "B", account_id=1, omitted=["device_name"])],
    )
    JOBS["device_delete_audit"](spark, first_dir, out_dir, prefix="")
    JOBS["device_rules_lifecycle"](spark, first_dir, out_dir)
    second_dir = write_inputs(
        tmp_path / "2", device_import=[make_import_line(1, "C", account_id=1)]
    )
    JOBS["insert_if_account_exists"](spark, second_dir, out_dir)

    store = Store(spark, out_dir)
    assert collect_as_dict(store.read("device"), "chip_id", "device_id") == {"C": 9}
    audit = collect_as_dict(store.read("device_audit"), "device_id", "message")
    assert audit == {7: None, 8: "Было удалено устройство с именем Device 8"}
    assert values(store.read("refusals/device_rules_lifecycle"), "reason") == [
        "parameters"
    ]
    assert values(
        JOBS["accounts_by_device_count"](spark, out_dir), "devices_count"
    ) == [1]


def test_rejected_batch_inserts_no_rows(spark, odd_dir, out_dir):
    report = JOBS["device_append_statements"](spark, odd_dir, out_dir).collect()
    store = Store(spark, out_dir)
    key_ranges = [
        range(row.first_key, row.last_key + 1) for row in report if row.accepted
    ]
    new_keys = [key for keys in key_ranges for key in keys]
    existing_keys = [row["device_id"] for row in load_inputs(odd_dir)["device"]]
    assert values(store.read("device"), "device_id") == sorted(existing_keys + new_keys)
    rejected = {(row.batch_id,): row.line_count for row in report if not row.accepted}
    assert (
        to_multiset(store.read("rejects/device_append_statements").select("batch_id"))
        == rejected
    )


def test_no_action_allows_deleting_accounts_without_devices(spark, tmp_path, out_dir):
    deletes = [{"seq": 1, "op": "delete", "account_id": 2}]
    input_dir = write_inputs(
        tmp_path / "in", account=[account(1), account(2)], account_change=deletes
    )
    result = JOBS["delete_accounts_no_action"](spark, input_dir, out_dir)
    assert_same_rows(result, [(2, "u2@example.ru", 0, "deleted")])
    assert values(Store(spark, out_dir).read("account"), "account_id") == [1]


def test_set_null_is_rejected_when_owner_is_required(spark, odd_dir, out_dir):
    devices = JOBS["delete_accounts_set_null"](
        spark, odd_dir, out_dir, owner_required=True
    )
    store = Store(spark, out_dir)
    assert devices.filter("cleared").isEmpty()
    assert store.read("account").count() == len(load_inputs(odd_dir)["account"])
    assert values(store.read("refusals/delete_accounts_set_null"), "reason") == [
        "required_column"
    ]


def test_repaired_model_passes_audit_without_data_loss(
    spark, odd_dir, out_dir, tmp_path
):
    JOBS["model_repair"](spark, odd_dir, out_dir)
    assert JOBS["relationship_audit"](spark, out_dir, str(tmp_path / "audit")).isEmpty()
    assert JOBS["add_device_foreign_key"](spark, out_dir, strict=True).isEmpty()
    assert JOBS["model_repair"](spark, odd_dir, out_dir).isEmpty()
    store = Store(spark, out_dir)
    combined = store.read("favourite").union(store.read("quarantine/favourite"))
    assert_same_rows(
        combined, [row.values() for row in load_inputs(odd_dir)["favourite"]]
    )


def test_erasure_leaves_no_new_orphans(spark, odd_dir, out_dir):
    def get_orphan_ids(input_dir: str) -> set:
        orphans = JOBS["relationship_audit"](spark, input_dir).filter("rule = 'orphan'")
        return set(to_multiset(orphans.drop("row_count")))

    assert not JOBS["account_erasure"](spark, odd_dir, out_dir).isEmpty()
    assert get_orphan_ids(out_dir) <= get_orphan_ids(odd_dir)


@pytest.mark.parametrize("name", ["import_rule_violations", "add_device_foreign_key"])
def test_strict_audit_raises_on_violations(spark, odd_dir, name):
    with pytest.raises(StatementRejectedError):
        JOBS[name](spark, odd_dir, strict=True)


@pytest.mark.parametrize(
    "columns", [{"email": ["a"]}, {"email": ["a"], "users_count_limit": [5]}]
)
def test_materialized_view_is_schema_bound(spark, odd_dir, out_dir, tmp_path, columns):
    before = to_multiset(JOBS["account_limit_view"](spark, odd_dir, out_dir))
    pq.write_table(pa.table(columns), input_path(tmp_path, "account"))
    Store(spark, out_dir).commit(
        {"account": spark.read.parquet(input_path(tmp_path, "account"))}
    )
    for store_dir in (out_dir, None):
        with pytest.raises(StatementRejectedError, match="schema_bound"):
            JOBS["account_limit_view"](spark, str(tmp_path), store_dir)
    assert to_multiset(Store(spark, out_dir).read("account_limit_view")) == before


def test_feed_with_missing_column_is_rejected_instead_of_null_filled(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        JOBS["account_merge"](spark, str(tmp_path))
    feed_path = input_path(write_inputs(tmp_path), "account_change")
    pq.write_table(pq.read_table(feed_path).drop_columns("devices_limit"), feed_path)
    with pytest.raises(StatementRejectedError, match="lacks devices_limit"):
        JOBS["account_merge"](spark, str(tmp_path))


def test_name_lookup_reads_only_the_covering_index(spark, odd_dir, empty_dir, out_dir):
    JOBS["covering_name_lookup"](spark, odd_dir, out_dir)
    result = JOBS["covering_name_lookup"](
        spark, empty_dir, out_dir, name="alice", rebuild=False
    )
    devices = [
        row for row in load_inputs(odd_dir)["device"] if row["device_name"] == "alice"
    ]
    assert_same_rows(
        result, [(row["device_type"], row["powered_by"]) for row in devices]
    )
    assert "EqualTo(device_name,alice)" in get_physical_plan(result)
    for path in Path(out_dir, "tables").rglob("*.parquet"):
        names = pq.read_table(path)["device_name"].drop_null().to_pylist()
        assert names == sorted(names)


def test_provisioning_handles_restart_catalog_loss_and_replace(
    spark, odd_dir, empty_dir, out_dir
):
    def provision_and_list_nonempty(input_dir: str, **options) -> set:
        counts = JOBS["provision_model_tables"](
            spark, input_dir, out_dir, namespace="new", **options
        )
        return set(values(counts.filter("row_count > 0"), "table_name"))

    with stop_at_commit(2):
        provision_and_list_nonempty(odd_dir)
    spark.range(3).write.saveAsTable("new.device", path=f"{out_dir}-foreign")
    assert provision_and_list_nonempty(empty_dir) == {"device"}
    spark.sql("DROP DATABASE new CASCADE")
    assert provision_and_list_nonempty(odd_dir) == {"device"}
    assert len(provision_and_list_nonempty(odd_dir, replace=True)) == 8


def test_reload_fully_overwrites_previous_load(
    spark, sample_dir, odd_dir, out_dir, no_broadcast
):
    name = "reload_and_publish_views"
    JOBS[name](spark, sample_dir, out_dir, namespace="reloaded")
    devices = JOBS[name](spark, odd_dir, out_dir, namespace="reloaded")
    assert_matches_sql(devices, SQL[name], odd_dir)
    owned_devices = devices.dropna(subset="email").select(
        "chip_id", "email", "device_name", "device_type"
    )
    assert_same_rows(spark.table("reloaded.account_devices"), owned_devices)
    counts = devices.groupBy("device_type").agg({"device_name": "count"})
    assert_same_rows(spark.table("reloaded.device_count_by_type"), counts)
    limits = spark.table("reloaded.account_limit_view")
    assert_matches_sql(limits, SQL["account_limit_view"], odd_dir)
    view_count = spark.table("reloaded.device_by_name").count()
    assert (
        view_count
        == devices.count()
        == Store(spark, out_dir).counter("last_key/device")
    )


def test_both_databases_expose_all_accounts_with_one_fragment_empty(
    spark, tmp_path, out_dir
):
    accounts = [
        account(3),
        account(4) | {"email": "a.com"},
        account(5) | {"email": "a.org"},
    ]
    input_dir = write_inputs(tmp_path / "in", account=accounts)
    JOBS["account_fragments_lifecycle"](spark, input_dir, out_dir, namespace="split")
    assert values(spark.table("split_ru.account_view"), "account_id") == [4]
    assert_same_rows(
        spark.table("split_ru.account_view"), spark.table("split_com.account_view")
    )
    assert spark.table("split_ru.account").isEmpty()
    assert (
        get_physical_plan(
            spark.table("split_ru.account_view").filter("fragment = 'com'")
        ).count("Scan")
        == 1
    )
    store = Store(spark, out_dir)
    assert values(store.read("rejects/unrouted_accounts"), "account_id") == [5]
    assert values(store.read("refusals/account_fragments_lifecycle"), "reason") == [
        "identity"
    ]


def test_update_rewrites_only_one_vertical_partition(
    spark, odd_dir, out_dir, no_broadcast
):
    devices = JOBS["device_halves_lifecycle"](spark, odd_dir, out_dir)
    split, updated, final = (Store(spark, out_dir, version) for version in (2, 3, None))
    assert split.dataset("parameters/device") == updated.dataset("parameters/device")
    assert split.dataset("info/device") != updated.dataset("info/device")
    for table in ("info/device", "parameters/device"):
        assert values(final.read(table), "device_id") == values(devices, "device_id")
    assert "Exchange" not in get_physical_plan(devices)


@pytest.mark.parametrize(
    "name", ["joined_view_lifecycle", "linked_databases_lifecycle"]
)
def test_both_rejected_view_writes_are_reported(spark, odd_dir, out_dir, name):
    JOBS[name](spark, odd_dir, out_dir)
    rejections = Store(spark, out_dir).read(f"refusals/{name}")
    assert values(rejections, "reason") == ["owner", "parameters"]


def test_count_report_is_sorted(spark, sample_dir):
    report = JOBS["accounts_by_device_count"](spark, sample_dir)
    counts = [row.devices_count for row in report.collect()]
    assert counts == sorted(counts)


def test_report_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(
        JOBS["named_devices_report"](spark, sample_dir, device_type=3, powered_by=True)
    )
    assert "EqualTo(device_type,3)" in plan and "description" not in plan


def test_filter_is_pushed_down_through_salted_join(spark, odd_dir, no_broadcast):
    plan = get_physical_plan(
        JOBS["account_devices"](spark, odd_dir).filter("chip_id = 'C7'")
    )
    assert "_salt" in plan and "EqualTo(chip_id,C7)" in plan


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["devices_of_types", odd_dir, "--types", "2", "3", "--result", result_path]
        )
        == 0
    )
    assert set(values(spark.read.parquet(result_path), "type_name")) == {
        "light",
        "air controller",
    }
    assert cli.main(["user_limit_report", odd_dir, "--day", "2025-03-31"]) == 0
    assert cli.main(["add_device_foreign_key", odd_dir, "--strict"]) == 1


def test_every_job_is_listed_in_help_and_docs():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    usage = cli.build_parser().format_help()
    assert [name for name in JOBS if name not in usage or f"`{name}`" not in docs] == []


def test_view_delete_and_update_share_a_shuffle_despite_key_skew(
    spark, tmp_path, no_broadcast
):
    accounts = [{"account_id": key, "email": f"{key}.ru"} for key in (0, 1)]
    devices = [
        {"device_id": n, "chip_id": f"C{n}", "account_id": n % 3} for n in range(9000)
    ]
    deletes = [{"seq": 1, "op": "delete", "account_id": 1}]
    input_dir = write_inputs(
        tmp_path, account=accounts, device=devices, account_change=deletes
    )
    with work_done(spark) as metrics:
        result = JOBS["joined_view_lifecycle"](spark, input_dir)
    # Expect one shuffle for chip ID validation and one shared by both writes.
    assert metrics["shuffled_rows"] < 2.5 * len(devices)
    expected_names = {row["chip_id"]: "favourite device" for row in devices[::3]}
    assert collect_as_dict(result, "chip_id", "device_name") == expected_names
