"""Tests comparing the bucket-digest snapshot diff with the plain join-based diff."""

from __future__ import annotations

import pytest

from tablewarden.operators import snapshots
from tablewarden.plans.staging import stage
from tests.support import assert_same_rows, create_df, work_done


def format_differences(diff_df):
    return diff_df.selectExpr(
        "id", "change_type", "string(changed_columns)", "before", "after"
    )


@pytest.mark.parametrize("buckets", [1, 64])
def test_digest_diff_handles_moved_nulls_swapped_values_and_widened_types(
    spark, buckets
):
    unchanged_rows = [(n, "x", None, n) for n in range(10, 40)]
    old_rows = [
        (1, "a", None, 1),
        (2, "ab", "c", 1),
        (3, "p", "", 1),
        (4, "q", "", 1),
        (5, "", "", 1),
    ]
    new_rows = [
        (1, None, "a", 1),
        (2, "a", "bc", 1),
        (3, "q", "", 1),
        (4, "p", "", 1),
        (6, "", "", 1),
    ]
    before_df = create_df(
        spark, "id int, one string, two string, n smallint", old_rows + unchanged_rows
    )
    after_df = create_df(
        spark, "id bigint, one string, two string, n bigint", new_rows + unchanged_rows
    )
    diff_df = snapshots.diff_by_digests(before_df, after_df, "id", buckets)
    assert_same_rows(
        format_differences(diff_df),
        format_differences(snapshots.diff(before_df, after_df, "id")),
    )
    assert diff_df.count() == 6


def test_only_differing_buckets_are_joined(spark, no_broadcast):
    before_df = stage(
        spark.range(200_000, numPartitions=2).selectExpr("id", "string(id) AS name")
    )
    after_df = stage(
        before_df.filter("id != 5").selectExpr("id", "IF(id = 77, NULL, name) AS name")
    )
    with work_done(spark) as metrics:
        diff_df = snapshots.diff_by_digests(before_df, after_df, "id", 1024).select(
            "id", "change_type"
        )
        assert_same_rows(diff_df, [(5, "removed"), (77, "changed")])
    assert metrics["shuffled_rows"] < 10_000
    assert snapshots.find_differing_buckets(before_df, before_df, "id", 1024).isEmpty()
