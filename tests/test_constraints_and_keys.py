"""Tests for defaults, column constraints, unique keys and surrogate keys."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tablewarden.errors import StatementRejectedError
from tablewarden.operators import constraints, screening
from tablewarden.operators.defaults import fill_absent, fill_omitted
from tablewarden.operators.keys import assign_keys, assign_uuids, assign_sequence_keys
from tablewarden.smarthome.model import ACCOUNT, DEVICE, DEVICE_OWNER, DEVICE_VALUES
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    get_physical_plan,
    values,
)


def test_default_fills_omitted_column_but_not_explicit_null(spark):
    df = create_df(
        spark,
        "n int, omitted array<string>, device_name string, chip_id string",
        [
            (1, ["device_name", "chip_id"], "stale", "A"),
            (2, [], None, "B"),
            (3, ["x"], "", "C"),
        ],
    )
    spec = DEVICE.only("device_name", "chip_id")
    filled_df = fill_omitted(df, spec).drop("omitted")
    assert_same_rows(filled_df, [(1, "Device", "A"), (2, None, "B"), (3, "", "C")])
    assert values(fill_omitted(df, spec, spec.names), "chip_id") == [None, "B", "C"]


def test_missing_columns_get_defaults(spark):
    df = create_df(spark, "email string, devices_limit smallint", [("a", None)])
    filled_df = ACCOUNT.conform(fill_absent(df, ACCOUNT, date(2025, 1, 2)))
    assert_same_rows(filled_df, [(None, "a", 5, None, None, date(2025, 1, 2), None)])


def test_finds_all_rule_violations_without_shuffle(spark):
    df = create_df(
        spark,
        "n int, chip_id string, device_name string, device_type int",
        [
            (1, "", "🏠" * 20, 3),
            (2, None, None, None),
            (3, "a" * 17, "n" * 20 + " ", 256),
        ],
    )
    result = constraints.find_rule_violations(df, DEVICE_VALUES, ["n"])
    null_rules = ["chip_id_null", "device_type_null"]
    value_rules = ["chip_id_length", "chip_id_case", "device_name_length"]
    value_rules += ["device_type_range", "device_type_check"]
    assert_same_rows(
        result, [(2, r) for r in null_rules] + [(3, r) for r in value_rules]
    )
    assert "Exchange" not in get_physical_plan(result)


def test_devices_limit_must_fit_unsigned_byte(spark):
    df = create_df(spark, "devices_limit int", [(-1,), (0,), (255,), (256,), (None,)])
    screened_df = screening.reject_invalid(df, ACCOUNT.only("devices_limit"))
    assert values(screening.accepted(screened_df), "devices_limit") == [None, 0, 255]


def test_validate_table_raises_with_violations(spark):
    spec = ACCOUNT.only("account_id", "email")
    df = create_df(
        spark, "account_id int, email string", [(1, "a"), (2, "a"), (3, None)]
    )
    assert constraints.validate_table(df.limit(1), spec).dtypes[0] == (
        "account_id",
        "bigint",
    )
    with pytest.raises(StatementRejectedError) as exc_info:
        constraints.validate_table(df, spec)
    expected = [("email_unique", '{"email":"a"}'), ("email_null", '{"account_id":3}')]
    assert_same_rows(exc_info.value.rows, expected)


def test_add_foreign_key_rejects_orphans_but_allows_nulls(spark):
    parent_df = create_df(spark, "account_id bigint", [(1,)])
    child_df = create_df(spark, "account_id bigint", [(1,), (None,), (9,)])
    assert (
        constraints.add_foreign_key(child_df.limit(2), parent_df, DEVICE_OWNER)
        is DEVICE_OWNER
    )
    with pytest.raises(StatementRejectedError, match="missing_parent") as exc_info:
        constraints.add_foreign_key(child_df, parent_df, DEVICE_OWNER)
    assert values(exc_info.value.rows, "account_id") == [9]


def test_deduplication_skips_rejected_rows_and_keeps_their_first_reason(spark):
    df = create_df(
        spark,
        "n int, a string, b int",
        [
            (1, "x", 1),
            (2, "x", 1),
            (3, "x", 1),
            (4, "x", None),
            (5, "x", None),
            (6, None, 2),
        ],
    )
    existing_df = create_df(spark, "a string, b int", [(None, 2)])
    df = screening.reject_where(df.union(df), F.col("n") == 1, "invalid", "too_early")
    result = screening.reject_duplicates(
        df, [("a", "b")], "n", existing_df, redelivered=True
    )
    duplicates = dict.fromkeys([3, 5, 6], "a_b_unique")
    assert collect_as_dict(result, "n", "reason") == {
        1: "too_early",
        2: None,
        4: None,
        **duplicates,
    }


def test_screening_raises_on_reserved_column_name(spark):
    with pytest.raises(ValueError, match="status"):
        screening.accepted(create_df(spark, "status string", [("paid",)]))


def test_keys_increment_by_step_from_last_key(spark):
    df = create_df(spark, "name string", [("c",), ("a",), ("b",)])
    keyed_df, last_key = assign_keys(df, "key", "name", after=2**40, step=10)
    assert collect_as_dict(keyed_df, "name", "key") == {
        "a": 2**40 + 10,
        "b": 2**40 + 20,
        "c": 2**40 + 30,
    }
    assert last_key == 2**40 + 30
    assert assign_keys(df.limit(0), "key", "name", after=7).last_key == 7


def test_sequence_assigns_keys_only_to_matching_rows(spark):
    df = create_df(spark, "n int, key bigint", [(1, 50), (2, None), (3, None), (4, 60)])
    keyed_df, last_key = assign_sequence_keys(
        df, "key", "n", F.col("n").isin(2, 4), after=8
    )
    assert (collect_as_dict(keyed_df, "n", "key"), last_key) == (
        {1: 50, 2: 9, 3: None, 4: 10},
        10,
    )


@pytest.mark.parametrize(("derived_from", "version"), [(None, 4), ("id", 3)])
def test_uuids_are_well_formed_and_distinct(spark, derived_from, version):
    first = values(assign_uuids(spark.range(99), "key", derived_from), "key")
    second = values(assign_uuids(spark.range(99), "key", derived_from), "key")
    assert len(set(first)) == 99
    assert all(
        str(uuid.UUID(key)) == key and uuid.UUID(key).version == version
        for key in first
    )
    assert (first == second) == (derived_from is not None)


def test_audit_scales_partitions_with_id_count(spark, monkeypatch):
    monkeypatch.setattr(constraints, "IDS_PER_TASK", 100)
    tasks = 4 * spark.sparkContext.defaultParallelism + 20
    owner_ids = [
        *range(25 * tasks),
        *[7] * 25 * tasks,
        *[-1] * (25 * tasks - 6),
        -2,
        -2,
        None,
    ]
    account_ids = [*range(25 * tasks), -3, -4, -4, None]
    tables = {
        name: create_df(spark, "account_id bigint", zip(ids))
        for name, ids in (("device", owner_ids), ("account", account_ids))
    }
    result = constraints.audit_relationships(
        tables, [replace(DEVICE_OWNER, mandatory=True)]
    )
    assert (
        f"hashpartitioning(link, id, {tasks}), REPARTITION_BY_NUM"
        in get_physical_plan(result)
    )
    childless = [("childless", key, 1) for key in (-3, -4, -4, None)]
    orphans = [("orphan", -1, 25 * tasks - 6), ("orphan", -2, 2)]
    assert_same_rows(
        result, [("device", "account", *row) for row in childless + orphans]
    )
