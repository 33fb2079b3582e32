"""Tests that materialized views rewrite only affected partitions and still match a full rebuild."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewarden.errors import StatementRejectedError
from tablewarden.operators.mutations import Statement
from tablewarden.smarthome import JOBS
from tablewarden.smarthome.inputs import input_path
from tablewarden.smarthome.model import TABLES
from tablewarden.smarthome.run import Run
from tablewarden.smarthome.view_upkeep import LIMIT_VIEW, NAME_VIEW, OWNER_VIEW, VIEWS
from tablewarden.sources import parts
from tablewarden.sources.store import Store
from tests.support import assert_same_rows, count_parquet_rows, work_done


def create_run_with_views(spark, data_dir: str, out_dir: str) -> Run:
    run = Run(spark, data_dir, out_dir, "views")
    for view in VIEWS.values():
        run.store.commit(view.build(run.store, run.model_tables()))
    return run


def count_rewritten_parts(run: Run, table: str, statement: Statement) -> dict[str, int]:
    before = {name: run.store.folders(name).paths for name in VIEWS}
    run.commit(
        {table: statement.apply(run.table(table), (), TABLES[table])}, as_patches=True
    )
    return {
        name: len({*run.store.folders(name).paths} - {*before[name]}) for name in VIEWS
    }


def assert_views_equal_a_rebuild(store: Store) -> None:
    accounts = store.read("account")
    devices = store.read("device")
    joined = devices.join(accounts, "account_id")
    for name, df in {
        NAME_VIEW: devices,
        LIMIT_VIEW.name: accounts,
        OWNER_VIEW: joined,
    }.items():
        assert_same_rows(store.read(name), df.select(store.read(name).columns))


def test_single_row_write_rewrites_only_affected_partitions_without_full_shuffle(
    spark, sample_dir, out_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    run = create_run_with_views(session, sample_dir, out_dir)
    owned_devices = run.table(OWNER_VIEW).filter(
        "device_name = 'Device' AND account_id != 1"
    )
    device = owned_devices.orderBy("device_id").first()
    device_filter = f"device_id = {device.device_id}"
    account_filter = f"account_id = {device.account_id}"
    writes = [
        (
            "device",
            Statement("update", device_filter, {"description": "'hall'"}),
            (0, 0, 0),
        ),
        (
            "device",
            Statement("update", device_filter, {"device_name": "'🏠'"}),
            (2, 0, 1),
        ),
        (
            "account",
            Statement("update", account_filter, {"users_count_limit": "77"}),
            (0, 1, 0),
        ),
        (
            "account",
            Statement("update", account_filter, {"email": "email || 'x'"}),
            (0, 1, 1),
        ),
        ("device", Statement("delete", device_filter), (1, 0, 1)),
    ]
    device_count = run.table("device").count()
    for table, statement, expected in writes:
        with work_done(session) as metrics:
            assert count_rewritten_parts(run, table, statement) == dict(
                zip(VIEWS, expected)
            )
        assert metrics["shuffled_rows"] < device_count / 2
    assert_views_equal_a_rebuild(run.store)


def test_table_overwrite_rewrites_only_changed_view_partitions(spark, odd_dir, out_dir):
    run = create_run_with_views(spark, odd_dir, out_dir)
    before = {name: {*run.store.folders(name).paths} for name in VIEWS}
    deleted_id = run.table(OWNER_VIEW).first().device_id
    run.commit({"device": run.table("device").filter(f"device_id != {deleted_id}")})
    assert [len({*run.store.folders(name).paths} - before[name]) for name in VIEWS] == [
        1,
        0,
        1,
    ]
    assert_views_equal_a_rebuild(run.store)


def test_partitions_rebalance_on_hot_key_and_can_become_empty(
    spark, odd_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(parts, "PART_ROWS", 6)
    run = create_run_with_views(spark, odd_dir, out_dir)

    def get_partition_sizes() -> list[int]:
        return [
            count_parquet_rows([path]) for path in run.store.folders(NAME_VIEW).paths
        ]

    assert get_partition_sizes() == [6] * 10
    count_rewritten_parts(
        run, "device", Statement("update", assign={"device_name": "'same'"})
    )
    assert get_partition_sizes() == [6] * 10
    snapshot = run.table(NAME_VIEW)
    count_rewritten_parts(run, "device", Statement("delete", "device_id < 100000"))
    assert sorted(get_partition_sizes()) == [0] * 9 + [1] and snapshot.count() == 60
    assert_views_equal_a_rebuild(run.store)


def test_joined_view_is_refreshed_after_writes_from_other_jobs(spark, odd_dir, out_dir):
    create_run_with_views(spark, odd_dir, out_dir)
    for name in (
        "view_insert_normalize",
        "email_collation_migration",
        "rekey_accounts",
    ):
        JOBS[name](spark, odd_dir, out_dir)
        assert_views_equal_a_rebuild(Store(spark, out_dir))


def test_inserts_after_patch_do_not_rewrite_base_files(spark, odd_dir, out_dir):
    run = create_run_with_views(spark, odd_dir, out_dir)
    deleted_id = run.table(OWNER_VIEW).first().device_id
    count_rewritten_parts(
        run, "device", Statement("delete", f"device_id = {deleted_id}")
    )
    before = run.table("device")
    JOBS["view_insert_normalize"](spark, odd_dir, out_dir)

    store = Store(spark, out_dir)
    assert any(path.endswith(input_path(odd_dir, "device")) for path in store.paths)
    assert before.exceptAll(store.read("device")).isEmpty()
    assert store.read("device").count() > before.count()
    assert_views_equal_a_rebuild(store)


def test_views_on_empty_tables_are_populated_by_first_insert(
    spark, empty_dir, odd_dir, out_dir
):
    create_run_with_views(spark, empty_dir, out_dir)
    JOBS["view_insert_normalize"](spark, odd_dir, out_dir)
    assert not Store(spark, out_dir).read(OWNER_VIEW).isEmpty()
    assert_views_equal_a_rebuild(Store(spark, out_dir))


@pytest.mark.parametrize("columns", [{}, {"users_count_limit": ["five"]}])
def test_view_rejects_missing_column_or_type_mismatch_in_any_file(
    spark, tmp_path, columns
):
    (tmp_path / "account.parquet").mkdir()
    valid_columns = {"users_count_limit": pa.array([None], pa.int16())}
    for name, extra_columns in {
        "a": valid_columns,
        "b": columns,
        "c": valid_columns,
    }.items():
        path = f"{input_path(tmp_path, 'account')}/{name}.parquet"
        pq.write_table(pa.table({"email": [name], **extra_columns}), path)
    with pytest.raises(StatementRejectedError, match="schema_bound"):
        JOBS["account_limit_view"](spark, str(tmp_path))
