"""Tests for atomic commits and catalog operations."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewarden.errors import ConcurrentCommitError, StatementRejectedError
from tablewarden.smarthome.model import DEVICE
from tablewarden.sources import catalog
from tablewarden.sources import store as store_module
from tablewarden.sources.datasets import write_partitioned
from tablewarden.sources.feeds import filter_new_rows
from tablewarden.sources.literals import from_rows
from tablewarden.sources.store import Append, Patch, Store
from tests.support import assert_same_rows, create_df, get_physical_plan, values


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "id bigint, name string", rows)


@pytest.fixture
def store(spark, out_dir, pairs):
    store = Store(spark, out_dir)
    store.commit({"items": pairs((1, "a"), (2, "b"))}, {"last": 2})
    return store


@pytest.fixture
def database(spark, tmp_path):
    name = f"db_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path / "database"))
    return name


def test_commit_is_visible_only_to_new_readers(spark, store, pairs):
    snapshot_df = store.read("items")
    store.commit({"items": Append(pairs((3, None)).select("name", "id"))}, {"last": 3})
    reopened = Store(spark, store.root)
    assert_same_rows(reopened.read("items"), [(1, "a"), (2, "b"), (3, None)])
    assert (reopened.counter("last"), reopened.counter("other")) == (3, None)
    assert (
        snapshot_df.count()
        == Store(spark, store.root, version=1).read("items").count()
        == 2
    )


def test_store_opens_latest_version_and_lists_only_referenced_paths(
    spark, store, pairs
):
    old_paths = store.paths
    store.commit({"items": pairs((3, "c"))})
    for version in range(3, 12):
        store.commit({})
        assert Store(spark, store.root).version == version
    assert store.paths == set(store.dataset("items").paths) != old_paths


def test_append_preserves_existing_files(store, pairs):
    original_files = set(store.read("items").inputFiles())
    store.commit({"items": Append(pairs((3, "c")))})
    assert original_files < set(store.read("items").inputFiles())


def test_failed_table_write_aborts_entire_commit(spark, store, pairs):
    failing_df = spark.range(1).select(
        F.assert_true(F.col("id") > 0).cast("int").alias("id")
    )
    with pytest.raises(PySparkException):
        store.commit({"items": pairs((9, "z")), "others": failing_df}, {"last": 9})
    reopened = Store(spark, store.root)
    assert (reopened.table_names, reopened.counter("last")) == (["items"], 2)
    assert values(reopened.read("items"), "id") == [1, 2]


def test_concurrent_commit_is_rejected(spark, store, pairs):
    Store(spark, store.root).commit({"items": pairs((5, "first"))})
    with pytest.raises(ConcurrentCommitError):
        store.commit({"items": pairs((6, "second"))})
    assert values(Store(spark, store.root).read("items"), "name") == ["first"]


@pytest.mark.parametrize("most_patches", [2, 32])
def test_patches_produce_same_rows_with_and_without_compaction(
    spark, store, pairs, monkeypatch, most_patches
):
    monkeypatch.setattr(store_module, "MOST_PATCHES", most_patches)
    store.commit(
        {"items": Patch("id", pairs((1, "gone"), (3, None)), F.col("name") == "gone")}
    )
    store.commit({"items": Patch("id", pairs((1, "back"), (4, "d")))})
    store.commit({"items": Patch("id", pairs((4, None)).select("id"), removed=True)})
    assert_same_rows(
        Store(spark, store.root).read("items"), [(1, "back"), (2, "b"), (3, None)]
    )
    store.commit({"items": Append(pairs((4, "again")))})
    assert values(store.read("items"), "id") == [1, 2, 3, 4]


def test_bucketed_tables_join_without_a_shuffle_after_appends(
    store, pairs, no_broadcast
):
    names = ("left", "right")
    store.commit({name: store.write(name, pairs((1, name)), "id", 4) for name in names})
    store.commit({name: Append(pairs((2, name), (3, name))) for name in names})
    joined_df = store.read("left").join(store.read("right"), "id")
    assert "Exchange" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, [(key, *names) for key in (1, 2, 3)])


def test_write_partitioned_returns_empty_dataset_for_unused_value(
    spark, pairs, out_dir
):
    partitions = write_partitioned(pairs((1, "a")), out_dir, "name", ["a", "b"])
    assert [
        values(partition.read(spark), "id") for partition in partitions.values()
    ] == [[1], []]


def test_incremental_read_skips_committed_rows(spark, store):
    first_batch = filter_new_rows(
        create_df(spark, "seq bigint", [(-1,), (4,)]), store, "reader"
    )
    store.commit({}, first_batch.counters)
    second_batch = filter_new_rows(
        create_df(spark, "seq bigint", [(4,), (9,), (-1,)]), store, "reader"
    )
    assert (values(first_batch.rows, "seq"), values(second_batch.rows, "seq")) == (
        [-1, 4],
        [9],
    )
    assert second_batch.counters == {"last_seq/reader": 9, "set_aside/reader": 2}
    store.commit({}, second_batch.counters)
    assert filter_new_rows(first_batch.rows, store, "reader").counters == {
        "set_aside/reader": 4
    }


def test_literal_rows_use_declared_types(spark):
    df = from_rows(spark, DEVICE, [("A", 255), (None, 1)], ["chip_id", "device_type"])
    assert df.dtypes == [("chip_id", "string"), ("device_type", "smallint")]
    assert_same_rows(df, [("A", 255), (None, 1)])
    assert from_rows(spark, DEVICE, []).columns == DEVICE.names


def test_save_table_respects_save_mode_when_table_exists(
    spark, database, pairs, out_dir
):
    name = f"{database}.items"
    catalog.save_table(pairs((1, "a")), name, out_dir)
    original_df = catalog.read_source(spark, name)
    catalog.save_table(pairs((2, "b")), name, out_dir, "keep")
    with pytest.raises(StatementRejectedError, match="table_exists"):
        catalog.save_table(pairs((2, "b")), name, out_dir)
    assert values(spark.table(name), "id") == [1]
    catalog.save_table(pairs((2, "b")), name, out_dir, "replace")
    assert (values(spark.table(name), "id"), values(original_df, "id")) == ([2], [1])


def test_rename_reuses_files_and_rejects_existing_name(
    spark, database, pairs, tmp_path
):
    folder = str(tmp_path / "it's 100% odd")
    for name in ("items", "taken"):
        catalog.save_table(pairs((1, name)), f"{database}.{name}", folder)
    original_files = spark.table(f"{database}.items").inputFiles()
    with catalog.passing_database(spark, f"{database}_other") as temp_db:
        catalog.rename_table(spark, f"{database}.items", f"{temp_db}.items")
        assert not spark.catalog.tableExists(f"{database}.items")
        assert sorted(spark.table(f"{temp_db}.items").inputFiles()) == sorted(
            original_files
        )
        with pytest.raises(StatementRejectedError, match="table_exists"):
            catalog.rename_table(spark, f"{temp_db}.items", f"{database}.taken")
        catalog.rename_table(spark, f"{temp_db}.items", f"{database}.items")
    assert not spark.catalog.databaseExists(temp_db)
    assert_same_rows(spark.table(f"{database}.items"), [(1, "items")])


def test_rename_preserves_rows_of_partitioned_table(spark, database, pairs, out_dir):
    pairs((1, "a"), (2, "b")).write.partitionBy("name").saveAsTable(
        f"{database}.old", path=out_dir
    )
    catalog.rename_table(spark, f"{database}.old", f"{database}.new")
    assert_same_rows(spark.table(f"{database}.new"), [(1, "a"), (2, "b")])


def test_managed_table_is_never_dropped(spark, database, pairs, tmp_path):
    pairs((1, "a")).write.saveAsTable(f"{database}.managed")
    with pytest.raises(StatementRejectedError, match="not_external"):
        catalog.drop_table(spark, f"{database}.managed")
    assert list(Path(tmp_path, "database", "managed").glob("*.parquet"))


def test_identifier_rejects_sql_injection():
    with pytest.raises(ValueError, match="letters"):
        catalog.identifier("a` CASCADE --")
