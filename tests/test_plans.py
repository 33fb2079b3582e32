"""Tests for skew handling, running aggregates and lineage truncation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewarden.plans import skew
from tablewarden.plans.ordered import (
    RunningAggregate,
    number_rows,
    with_preceding_aggregates,
)
from tablewarden.plans.skew import (
    hint_shuffle_hash,
    join_many_to_one,
    prefilter_by_keys,
    pieces_per_key,
)
from tablewarden.plans.staging import (
    LoopState,
    run_concurrently,
    get_checkpoint_folder,
    stage,
    staging_scope,
)
from tablewarden.sources import files
from tests.support import (
    assert_same_rows,
    create_df,
    collect_as_dict,
    get_physical_plan,
    values,
)


def largest_partition_share(df) -> float:
    sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return sizes[-1] / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7L WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(30_000, numPartitions=4).selectExpr("id", key_expr)


def test_only_hot_keys_are_salted_including_null(skewed):
    hot_keys_df = skewed.filter(f"{pieces_per_key(skewed, ['key'])} > 1")
    assert values(hot_keys_df.select("key").distinct(), "key") == [None, 7]
    assert pieces_per_key(skewed, ["id"]) is None
    assert pieces_per_key(skewed.limit(0), ["key"]) is None


def test_more_frequent_key_gets_more_salt_buckets(spark):
    df = spark.range(1000).selectExpr("IF(id < 500, 0, IF(id < 550, 1, id)) AS key")
    buckets_df = df.distinct().selectExpr(
        "key", f"{pieces_per_key(df, ['key'])} AS pieces"
    )
    bucket_counts = collect_as_dict(buckets_df, "key", "pieces")
    assert bucket_counts[0] > bucket_counts[1] > bucket_counts[999] == 1


def test_prefilter_broadcasts_keys_of_small_batch(spark):
    large_df = spark.range(5_000_000).selectExpr("nullif(id, 3) AS key")
    filtered_df = prefilter_by_keys(
        large_df, create_df(spark, "key bigint", [(7,), (7,), (None,), (-1,)]), ["key"]
    )
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)
    assert values(filtered_df, "key") == [None, 7]
    assert prefilter_by_keys(large_df, large_df, ["key"]) is large_df


def test_shuffle_hash_hint_requires_small_partitions(
    spark, skewed, no_broadcast, monkeypatch
):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    joined_df = join_many_to_one(skewed, hint_shuffle_hash(lookup_df, skewed), ["key"])
    assert "ShuffledHashJoin" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", "left"))
    monkeypatch.setattr(skew, "HASHED_BYTES_PER_PARTITION", 100)
    assert hint_shuffle_hash(lookup_df, skewed) is lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS double")
    joined_df = join_many_to_one(skewed, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_reduces_partition_skew(
    spark, skewed, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS double")
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_share(join_many_to_one(skewed, lookup_df, ["key"])) < 1 / 5


def test_small_side_is_broadcast(spark, skewed):
    joined_df = join_many_to_one(skewed, spark.range(9).toDF("key"), ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_full_outer_join_is_rejected(skewed):
    with pytest.raises(ValueError, match="full"):
        join_many_to_one(skewed, skewed, ["key"], "full")


def test_preceding_aggregates_match_window_functions(skewed):
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_col = F.when(
        F.col("id") % 4999 == 0, F.struct("id", F.lit("x").alias("tag"))
    )
    result_df = with_preceding_aggregates(
        skewed,
        ["key"],
        ["id"],
        total=RunningAggregate(F.sum, F.col("id")),
        last=RunningAggregate(F.max, sparse_col),
    )
    expected_df = skewed.select(
        "*", F.sum("id").over(window), F.max(sparse_col).over(window)
    )
    assert_same_rows(result_df, expected_df)


def test_preceding_aggregates_avoid_partition_skew(skewed, fixed_partitions):
    result_df = with_preceding_aggregates(
        skewed, ["key"], ["id"], total=RunningAggregate(F.sum, F.col("id"))
    )
    assert (
        largest_partition_share(result_df.filter("total IS NULL OR total >= 0")) < 1 / 5
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_independent_of_input_partitioning(
    spark, fixed_partitions, partitions
):
    ids = random.Random(1).sample(range(-(2**61), 2**61), 3000)
    df = create_df(spark, "id bigint", [(key,) for key in ids]).repartition(partitions)
    numbered_df, count = number_rows(
        df, "n", ["id"], where=F.nullif("id", F.lit(ids[0])) % 3 != 0
    )
    matching_ids = sorted(key for key in ids[1:] if key % 3)
    assert count == len(matching_ids)
    assert collect_as_dict(numbered_df, "id", "n") == dict.fromkeys(ids) | dict(
        zip(matching_ids, range(count))
    )


def test_stage_materializes_stable_rows_in_checkpoint_folder(spark):
    staged_df = stage(spark.range(20).select(F.uuid().alias("key")))
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert_same_rows(staged_df, staged_df.repartition(3))


def test_staging_scope_deletes_only_its_own_files(spark):
    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        scoped_files = stage(unscoped_df).inputFiles()
        assert all(files.exists(spark, path) for path in scoped_files)
    assert not any(files.exists(spark, path) for path in scoped_files)
    assert values(unscoped_df, "id") == [0, 1, 2]


def test_loop_state_retains_only_latest_iteration(spark):
    state, df = LoopState(), spark.range(3)
    with staging_scope(spark) as folders:
        for _ in range(3):
            df = state.advance(df.selectExpr("id + 1 AS id"))
        assert [files.exists(spark, folder) for folder in folders] == [
            False,
            False,
            True,
        ]
        assert values(df, "id") == [3, 4, 5]


def test_concurrent_actions_preserve_order_and_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    sc.setLocalProperty(pool_property, "nightly")
    try:
        results = run_concurrently(
            spark, lambda item: (item, sc.getLocalProperty(pool_property)), "ab"
        )
    finally:
        sc.setLocalProperty(pool_property, None)
    assert results == [("a", "nightly"), ("b", "nightly")]
