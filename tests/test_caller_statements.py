"""Tests for caller-supplied updates and deletes on split and linked tables, using synthetic rows."""

from __future__ import annotations

import pytest

from tablewarden import cli
from tablewarden.operators.mutations import Statement
from tablewarden.smarthome import JOBS
from tablewarden.smarthome.run import Run
from tablewarden.sources.store import Store
from tests.support import assert_same_rows, collect_as_dict, values, write_inputs


@pytest.fixture
def folder(tmp_path) -> str:
    limits = {"a.ru": 1, "b.com": 200, "c.com": None}
    name_update = {
        "seq": 1,
        "op": "update",
        "device_id": 1,
        "assigned": ["device_name"],
    }
    return write_inputs(
        tmp_path / "in",
        account=[
            {
                "account_id": account_id,
                "email": email,
                "users_count_limit": limits[email],
            }
            for account_id, email in enumerate(limits, 1)
        ],
        device=[
            {"device_id": n, "chip_id": f"C{n}", "device_type": n} for n in (1, 2, 3)
        ],
        device_change=[name_update | {"device_name": "fed"}],
    )


def test_fragment_writes_resume_from_stored_state(spark, folder, out_dir):
    job_name = "fragment_write_where"
    raise_limits_json = (
        '{"op": "update", "assign": {"users_count_limit": "users_count_limit + 50"}}'
    )
    assert (
        cli.main(
            [job_name, folder, "--out-dir", out_dir, "--statements", raise_limits_json]
        )
        == 0
    )
    statements = [
        Statement.parse(raise_limits_json),
        Statement("update", "false", {"email": "'x.ru'"}),
        Statement("delete", "users_count_limit < 100"),
    ]
    result_df = JOBS[job_name](spark, folder, out_dir, statements=statements)
    assert_same_rows(
        result_df, [(1, "ru", 51, 3), (2, "com", 250, None), (3, "com", None, None)]
    )
    store = Store(spark, out_dir)
    assert store.read("ru/account").isEmpty()
    assert values(store.read(f"refusals/{job_name}"), "reason") == [
        "constraint",
        "identity",
    ]


def test_predicates_and_assignments_can_span_vertical_partitions(
    spark, folder, out_dir
):
    job_name = "split_device_write_where"
    first_batch = [
        Statement("update", "device_type < 3", {"device_name": "lower(chip_id)"})
    ]
    JOBS[job_name](spark, folder, out_dir, statements=first_batch)
    after_split, after_update = (Store(spark, out_dir, version) for version in (2, 3))
    assert after_split.dataset("parameters/device") == after_update.dataset(
        "parameters/device"
    )

    second_batch = [
        Statement(
            "update", assign={"description": "repeat(chip_id, 25 * device_type)"}
        ),
        Statement("update", assign={"device_type": "1"}),
        Statement("delete", "device_name = 'c2'"),
    ]
    result_df = JOBS[job_name](spark, folder, out_dir, statements=second_batch)
    assert_same_rows(
        result_df, [(1, "c1", None, "C1", 1, None), (3, None, None, "C3", 3, None)]
    )
    assert (
        values(JOBS["stored_halves_audit"](spark, folder, out_dir), "state")
        == ["whole"] * 2
    )
    rejected_df = Store(spark, out_dir).read(f"refusals/{job_name}")
    assert values(rejected_df, "reason") == ["constraint", "parameters"]


@pytest.mark.parametrize(
    ("name", "table", "key", "left"),
    [
        ("account_fragments_lifecycle", "com/account", "account_id", []),
        ("fragment_apply_changes", "com/account", "account_id", [3]),
        ("stored_halves_audit", "info/device", "device_id", [1, 3]),
        ("cross_database_devices", "accounts/account", "account_id", [1, 3]),
        ("stable_snapshot_report", "device_snapshot", "device_id", [1, 3]),
    ],
)
def test_deleted_rows_do_not_reappear_in_derived_tables(
    spark, folder, out_dir, name, table, key, left
):
    run = Run(spark, folder, out_dir, "earlier_deletes")
    run.commit(
        {
            base_table: run.table(base_table).filter(f"{base_table}_id != 2")
            for base_table in ("account", "device")
        }
    )
    JOBS[name](spark, folder, out_dir)
    assert values(Store(spark, out_dir).read(table), key) == left


def test_linked_table_validates_caller_statements(spark, folder, out_dir):
    job_name = "linked_device_update"
    statements = [
        Statement(
            "update",
            "chip_id != 'C3'",
            {"device_name": "coalesce(device_name, '') || '!'"},
        ),
        Statement("update", assign={"account_id": "account_id"}),
    ]
    for _ in range(2):
        result_df = JOBS[job_name](spark, folder, out_dir, statements=statements)
    assert collect_as_dict(result_df, "device_id", "device_name") == {
        1: "fed!!",
        2: "!!",
        3: None,
    }
    assert (
        values(Store(spark, out_dir).read(f"refusals/{job_name}"), "reason")
        == ["parameters"] * 2
    )


@pytest.mark.parametrize(
    "fields", [{"op": "update"}, {"op": "delete", "assign": {"a": "1"}}]
)
def test_rejects_malformed_statement(fields):
    with pytest.raises(ValueError):
        Statement(**fields)
