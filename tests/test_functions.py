"""Tests for column expressions and SQL routines."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tablewarden.functions import conditions, dates, text
from tablewarden.smarthome.routines import (
    register_count_routines,
    register_device_routines,
)
from tests.support import assert_same_rows, create_df, get_physical_plan


def evaluate(spark, dtype, inputs, expr_fn):
    df = create_df(spark, f"n int, value {dtype}", enumerate(inputs)).orderBy("n")
    return [row[0] for row in df.select(expr_fn(F.col("value"))).collect()]


def test_is_upper_matches_unicode_for_all_letters(spark):
    chars = [
        chr(codepoint)
        for codepoint in range(0x30000)
        if not 0xD800 <= codepoint <= 0xDFFF
    ]
    df = create_df(spark, "value string", [(f"A{c}",) for c in chars])
    # Letters given an uppercase mapping in Unicode 16, supported by Spark but not Python 3.13.
    unicode_16_chars = set(
        map(chr, [0x19B, 0x264, 0x1C8A, 0xA7CD, 0xA7DB, *range(0x10D70, 0x10D86)])
    )
    expected = [(f"A{c}",) for c in chars if c.upper() != c or c in unicode_16_chars]
    assert_same_rows(df.filter(~text.is_upper(F.col("value"))), expected)
    assert evaluate(spark, "string", ["", None], text.is_upper) == [True, None]


def test_case_folding_only_lowercases_and_trims_trailing_spaces(spark):
    result = evaluate(spark, "string", [" Éa  ", "A\t", "ИЯ", None], text.folded)
    assert result == [" éa", "a\t", "ия", None]


@pytest.mark.parametrize(
    ("ignore_case", "expected"),
    [
        (False, [True, False, False, False, None]),
        (True, [True, True, True, False, None]),
    ],
)
def test_like_pattern_matching(spark, ignore_case, expected):
    emails = ["a\n.ru", "a.RU", "a.ru ", "a.ru\n", None]
    result = evaluate(
        spark, "string", emails, lambda v: text.matches_like(v, "%.ru", ignore_case)
    )
    assert result == expected


def test_message_propagates_null(spark):
    result = evaluate(
        spark, "bigint", [2**40, None], lambda value: text.message("n ", value)
    )
    assert result == ["n 1099511627776", None]


def test_null_condition_takes_else_branch(spark):
    result = evaluate(
        spark, "boolean", [True, False, None], lambda v: conditions.if_else(v, 1, 2)
    )
    assert result == [1, 2, 2]


def test_remainder_has_sign_of_dividend(spark):
    result = evaluate(
        spark, "int", [4, -2, 3], lambda value: conditions.remainder_is(value, 3, 1)
    )
    assert result == [True, False, False]


def test_list_membership_predicates(spark):
    result = evaluate(
        spark, "int", [1, 4, None], lambda value: conditions.in_list(value, [1, 2])
    )
    assert result == [True, False, None]
    arrays = [["a"], [None, "b"], [], None, ["A"]]
    result = evaluate(
        spark, "array<string>", arrays, lambda v: conditions.contains_any(v, ["a"])
    )
    assert result == [True, False, False, False, False]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 1, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    result = evaluate(spark, "timestamp", [*timestamps, None], dates.utc_date)
    assert result == [date(2025, 3, 1), date(1969, 12, 31), None]


def test_today_defaults_to_current_date(spark):
    df = spark.range(1).select(
        dates.today() == F.current_date(), dates.today(date(2020, 1, 2))
    )
    assert tuple(df.first()) == (True, date(2020, 1, 2))


def test_routines_can_be_called_from_sql(spark):
    accounts_df = create_df(
        spark, "account_id bigint, email string", [(1, "a"), (2, "A")]
    )
    devices_df = create_df(
        spark,
        "chip_id string, device_name string, device_type int, powered_by boolean, account_id int",
        [
            ("X", "Device", 2, True, 1),
            ("Y", None, 2, True, 1),
            ("Z", "lamp", 2, None, 9),
        ],
    )
    register_device_routines(devices_df)
    register_count_routines(accounts_df, devices_df)

    query = "SELECT chip_id, is_device_named(device_name) FROM devices_by(2, with_battery => true)"
    assert_same_rows(spark.sql(query), [("X", False), ("Y", True)])
    assert_same_rows(
        spark.sql("SELECT * FROM account_device_counts()"), [(1, "a", 2), (2, "A", 0)]
    )
    result = spark.sql(
        "SELECT email, device_count(email) FROM VALUES 'a', 'A', 'b', NULL t(email)"
    )
    assert_same_rows(result, [("a", 2), ("A", 0), ("b", 0), (None, 0)])
    assert "Python" not in get_physical_plan(
        result
    ) and "NestedLoop" not in get_physical_plan(result)
