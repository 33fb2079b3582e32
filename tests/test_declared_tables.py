"""Tests for DDL-enforced constraints and validation on write. All rows are synthetic."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tablewarden.errors import StatementRejectedError
from tablewarden.operators.checked_writes import write_checked
from tablewarden.smarthome import JOBS
from tablewarden.smarthome.inputs import read_input
from tablewarden.smarthome.model import ACCOUNT, DEVICE
from tablewarden.sources import declared
from tablewarden.sources.store import Store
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

DEFAULTS = ("Device", "", None, False, 1)
NON_CHIP_COLUMNS = [
    "device_name",
    "description",
    "device_type",
    "powered_by",
    "account_id",
]


def test_table_enforces_defaults_and_length_limits_for_all_writers(
    spark, out_dir, tmp_path
):
    lines = [
        {"line_id": 1, "chip_id": "A" + " " * 30, "omitted": NON_CHIP_COLUMNS},
        {"line_id": 2, "chip_id": "🏠" * 16, "device_name": ""},
        {"line_id": 3, "chip_id": "B" * 16 + "\t"},
    ]
    first_dir = write_inputs(tmp_path / "1", device_import=lines)
    with stop_at_commit(2, after=True):
        JOBS["declared_table_load"](spark, first_dir, out_dir, namespace="declared")
    loaded_df = JOBS["declared_table_load"](
        spark, first_dir, out_dir, namespace="declared"
    )
    expected = [
        (1, "A" + " " * 15, *DEFAULTS),
        (2, "🏠" * 16, "", None, None, None, None),
    ]
    assert_same_rows(loaded_df, expected)
    store = Store(spark, out_dir)
    rejects_df = store.read("rejects/declared_table_load")
    assert collect_as_dict(rejects_df, "line_id", "reason") == {3: "chip_id_length"}
    counts = [
        store.counter(f"{kind}_lines/declared_table_load")
        for kind in ("stored", "rejected")
    ]
    assert counts == [2, 1]

    insert_sql = "INSERT INTO declared.declared_device (line_id, chip_id) VALUES"
    spark.sql(f"{insert_sql} (4, 'C')")
    with pytest.raises((PySparkException, Py4JJavaError), match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"{insert_sql} (5, 'D'), (6, '{'E' * 17}')")
    new_lines = [{**lines[0], "line_id": 7, "chip_id": "F"}]
    second_dir = write_inputs(tmp_path / "2", device_import=new_lines)
    loaded_df = JOBS["declared_table_load"](
        spark, second_dir, out_dir, namespace="declared"
    )
    assert_same_rows(loaded_df, [*expected, (4, "C", *DEFAULTS), (7, "F", *DEFAULTS)])
    with pytest.raises(StatementRejectedError, match="another store"):
        JOBS["declared_table_load"](spark, first_dir, namespace="declared")


def test_empty_input_produces_empty_table(spark, empty_dir):
    assert JOBS["declared_table_load"](spark, empty_dir).isEmpty()


def test_column_can_default_to_current_date(spark, out_dir):
    declared.create_external_table(spark, "declared_accounts", ACCOUNT, out_dir)
    declared.insert_columns(
        create_df(spark, "email string", [("a.ru",)]), "declared_accounts"
    )
    exprs = "devices_limit", "datediff(current_date(), create_date) IN (0, 1)"
    assert spark.table("declared_accounts").selectExpr(*exprs).first() == (5, True)


def test_checked_write_counts_violations_and_finds_max_key_in_one_scan(
    spark, odd_dir, out_dir
):
    lines = load_inputs(odd_dir)["device_import"]
    with work_done(spark) as metrics:
        result = write_checked(
            read_input(spark, odd_dir, "device_import"), DEVICE, out_dir
        )
    assert (metrics["jobs"], metrics["rows_read"], result.row_count) == (
        1,
        len(lines),
        len(lines),
    )
    assert result.last_key == max(line["device_id"] or 0 for line in lines)
    assert result.violations["device_id_null"] == sum(
        line["device_id"] is None for line in lines
    )
    assert result.violations["device_type_type"] == sum(
        x["device_type"] == 70000 for x in lines
    )
    with pytest.raises(StatementRejectedError, match="device_id_null"):
        result.accepted()

    empty_result = write_checked(
        read_input(spark, odd_dir, "device").limit(0), DEVICE, out_dir
    )
    assert (empty_result.row_count, empty_result.last_key) == (0, None)
    assert empty_result.accepted().read(spark).isEmpty()


def test_rejected_load_preserves_previous_table_version(spark, out_dir, tmp_path):
    for key, chip in ((7, "A"), (9, "lower")):
        devices = [{"device_id": key, "chip_id": chip, "device_type": 1}]
        JOBS["checked_table_load"](
            spark, write_inputs(tmp_path / chip, device=devices), out_dir
        )
    store = Store(spark, out_dir)
    assert values(store.read("checked/device"), "chip_id") == ["A"]
    assert store.counter("last_key/checked/device") == 7
    assert values(store.read("refusals/checked_table_load"), "statement") == [
        "load device"
    ]
