"""Tests for streaming from a live input directory with restarts, replayed batches and late data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tablewarden.smarthome import JOBS, expected_sql
from tablewarden.sources.store import Append, Store
from tablewarden.streaming import repeats
from tablewarden.streaming.repeats import deduplicate_batch
from tablewarden.streaming.runner import (
    BATCH_BYTES_SETTING,
    BatchEffect,
    make_idempotent_handler,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    count_parquet_rows,
    count_staged_rows,
    stop_at_commit,
    values,
    write_input,
    write_inputs,
)

SQL = expected_sql()
FEEDS = {
    "stream_account_creation": "device_request",
    "stream_committed_statements": "device_change",
    "stream_daily_request_counts": "device_request",
    "stream_delete_cascade": "account_change",
    "stream_device_load": "device_import",
    "stream_limit_view_refresh": "account_change",
    "stream_quota_admission": "device_request",
    "stream_request_routing": "device_request",
    "stream_transaction_apply": "device_change",
    "stream_type_count_view": "device_change",
}


@pytest.mark.parametrize("name", ["stream_quota_admission", "stream_request_routing"])
def test_interrupted_backfill_resumes_without_data_loss(spark, odd_dir, out_dir, name):
    with stop_at_commit(3):
        JOBS[name](spark, odd_dir, out_dir)
    assert_matches_sql(JOBS[name](spark, odd_dir, out_dir), SQL[name], odd_dir)
    final_version = Store(spark, out_dir).version
    JOBS[name](spark, odd_dir, out_dir)
    assert Store(spark, out_dir).version == final_version


def test_cascade_delete_updates_both_tables(spark, odd_dir, out_dir):
    JOBS["stream_delete_cascade"](spark, odd_dir, out_dir)
    store = Store(spark, out_dir)
    devices = store.read("device").select("device_id", "chip_id", "account_id")
    assert_matches_sql(devices, SQL["delete_accounts_cascade"], odd_dir)
    remaining_accounts_sql = "FROM account ANTI JOIN (FROM account_change WHERE op = 'delete') USING (account_id)"
    assert_matches_sql(store.read("account"), remaining_accounts_sql, odd_dir)


def test_open_transactions_are_not_rewritten_by_later_batches(
    spark, empty_dir, out_dir, tmp_path
):
    uncommitted_rows = [{"seq": n, "txn_id": n, "op": "delete"} for n in range(500)]
    later_rows = [
        {"seq": 500, "txn_id": 900, "op": "delete"},
        {"seq": 501, "txn_id": 7, "op": "commit"},
    ]
    inbox = tmp_path / "inbox"
    session = spark.newSession()
    inbox.mkdir()
    for batch_index, rows in enumerate([uncommitted_rows, later_rows]):
        write_input(inbox / f"{batch_index}.parquet", "device_change", rows)
        os.utime(inbox / f"{batch_index}.parquet", (batch_index + 1, batch_index + 1))
    session.conf.set(BATCH_BYTES_SETTING, 1)
    committed_df = JOBS["stream_committed_statements"](
        session, empty_dir, out_dir, inbox=str(inbox)
    )

    store = Store(spark, out_dir)
    assert values(committed_df, "seq") == [7]
    assert (
        count_parquet_rows(store.paths - Store(spark, out_dir, store.version - 1).paths)
        == 3
    )


def test_lost_checkpoint_raises_instead_of_skipping_batch(spark, out_dir):
    store = Store(spark, out_dir)
    handle_batch = make_idempotent_handler(
        store, "numbers", lambda batch_df: BatchEffect({"seen": Append(batch_df)})
    )
    for batch_id in (0, 1, 1):
        handle_batch(spark.range(2), batch_id)
    with pytest.raises(RuntimeError, match="checkpoint"):
        handle_batch(spark.range(2), 0)
    assert store.read("seen").count() == 4


@pytest.mark.parametrize(
    "name", ["stream_daily_request_counts", "stream_request_routing"]
)
def test_duplicates_are_dropped_without_a_state_store(spark, tmp_path, out_dir, name):
    # The email is synthetic.
    requests = [{"seq": seq, "email": "a.ru"} for seq in (1, 9, 9, 5, 1, 0, 5)]
    input_dir = write_inputs(tmp_path / "in", device_request=requests)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for batch_index, rows in enumerate([requests[:3], requests[3:]]):
        write_input(inbox / f"{batch_index}.parquet", "device_request", rows)
        result_df = JOBS[name](spark, input_dir, out_dir, inbox=str(inbox))
    assert_matches_sql(result_df, SQL[name], input_dir)
    assert not list(Path(out_dir).rglob("checkpoint/state"))
    assert values(Store(spark, out_dir).read(f"delivered/{name}"), "seq") == [
        0,
        1,
        5,
        9,
    ]


def test_id_is_marked_delivered_only_after_commit(spark, out_dir):
    def process_batch(*ids: int | None, commit: bool = True) -> list:
        deduplicated_df, tables = deduplicate_batch(
            create_df(spark, "id bigint", zip(ids)), "id", store, "ids"
        )
        if commit:
            store.commit(tables)
        return values(deduplicated_df, "id")

    store = Store(spark, out_dir)
    assert process_batch(3, 3) == [3]
    assert (
        process_batch(None, None, 2, 3, commit=False)
        == process_batch(None, 2, 3)
        == [None, 2]
    )
    assert process_batch(None) == []


def test_large_batch_stages_only_potential_duplicates(spark, out_dir, no_broadcast):
    batch_df = create_df(
        spark, "note string, id bigint", [("a", n) for n in [*range(1000), 5, 5, 7]]
    )
    store = Store(spark, out_dir)
    assert (
        count_staged_rows(
            spark, lambda: deduplicate_batch(batch_df, "id", store, "ids")
        )
        < 20
    )


@pytest.mark.parametrize("filter_blocks", [0, 1000])
def test_large_batch_drops_same_duplicates_with_and_without_filter(
    spark, out_dir, no_broadcast, monkeypatch, filter_blocks
):
    def process_batch(dtype: str, *ids: int | None) -> list:
        batch_df = create_df(spark, f"place int, id {dtype}", enumerate(ids))
        deduplicated_df, tables = deduplicate_batch(batch_df, "id", store, "ids")
        store.commit(tables)
        assert deduplicated_df.dtypes == batch_df.dtypes
        return values(deduplicated_df, "id")

    monkeypatch.setattr(repeats, "MAX_FILTER_BLOCKS", filter_blocks)
    store = Store(spark, out_dir)
    assert process_batch("bigint", 1, 3, 3, 9, None, None) == [None, 1, 3, 9]
    assert process_batch("int", None, 1, 2, 3, 3, 4, 4) == [2, 4]
    assert values(store.read("delivered/ids"), "id") == [None, 1, 2, 3, 4, 9]
