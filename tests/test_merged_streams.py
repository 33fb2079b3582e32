"""Tests for multi-feed streams with lag, redelivery and restarts. All emails are synthetic."""

from __future__ import annotations

import itertools
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tablewarden.operators import moves
from tablewarden.operators.replay import StatementEffects
from tablewarden.smarthome import JOBS
from tablewarden.smarthome.inputs import read_inputs
from tablewarden.sources import files
from tablewarden.sources.store import Store
from tablewarden.streaming.runner import BATCH_BYTES_SETTING
from tests import sequential
from tests.made_up import generate_edge_case_inputs
from tests.support import (
    assert_same_rows,
    load_inputs,
    collect_as_dict,
    count_parquet_rows,
    stop_at_commit,
    values,
    write_input,
    write_inputs,
)


class Inbox:
    """Streaming source directory whose files have strictly increasing modification times."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._times = itertools.count(1)

    def deliver(self, **feeds: list[dict]) -> None:
        for (feed, rows), mtime in zip(feeds.items(), self._times):
            path = Path(self.folder, feed, f"{mtime}.parquet")
            path.parent.mkdir(parents=True, exist_ok=True)
            write_input(path, feed, rows)
            os.utime(path, (mtime, mtime))


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path / "inbox")


def slice_by_seq(
    feed: list[dict], after_seq: float, max_seq: float = float("inf")
) -> list[dict]:
    return [row for row in feed if after_seq < row["seq"] <= max_seq]


def test_live_quota_waits_for_slowest_feed_and_recovers_on_restart(
    spark, odd_dir, out_dir, inbox
):
    inputs = load_inputs(odd_dir)
    expected = sequential.quota_admission_live(inputs)
    cutoffs = {"device_request": 600, "account_change": 250, "device_change": 400}

    def run_job(**options):
        return JOBS["stream_live_quota"](
            spark, odd_dir, out_dir, inbox=inbox.folder, **options
        )

    inbox.deliver(
        **{feed: slice_by_seq(inputs[feed], -10, seq) for feed, seq in cutoffs.items()}
    )
    watermark = max(
        row["seq"] for row in slice_by_seq(inputs["account_change"], -10, 250)
    )
    assert_same_rows(
        run_job(in_step=False), [row for row in expected if row[0] <= watermark]
    )

    inbox.deliver(
        **{feed: slice_by_seq(inputs[feed], seq - 50) for feed, seq in cutoffs.items()}
    )
    with stop_at_commit(1, after=True):
        run_job()
    assert_same_rows(run_job(), expected)
    rejects = Store(spark, out_dir).read("rejects/stream_live_quota")
    assert set(values(rejects, "reason")) == {"quota_exceeded"}


def test_size_limited_batches_apply_change_before_request_with_same_seq(
    spark, tmp_path, inbox
):
    duplicate_accounts = [
        {"account_id": key, "email": "a.ru", "devices_limit": key} for key in (1, 9)
    ]
    devices = [{"device_id": 4, "account_id": 1}]
    input_dir = write_inputs(
        tmp_path / "in", account=duplicate_accounts, device=devices
    )
    inbox.deliver(device_request=[{"seq": seq, "email": "a.ru"} for seq in (2, 5, 6)])
    for seq, key in ((1, 3), (5, 4)):
        inbox.deliver(
            device_change=[{"seq": seq, "txn_id": 1, "op": "delete", "device_id": key}]
        )
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 1)
    decisions = JOBS["stream_live_quota"](session, input_dir, inbox=inbox.folder)
    assert collect_as_dict(decisions, "seq", "admitted") == {
        2: False,
        5: True,
        6: False,
    }


def test_joined_view_matches_full_rebuild_with_interleaved_feeds(
    spark, odd_dir, out_dir, inbox
):
    inputs = load_inputs(odd_dir)
    account_changes = inputs["account_change"]
    device_changes = inputs["device_change"]

    def run_job():
        return JOBS["stream_joined_view_upkeep"](
            spark, odd_dir, out_dir, inbox=inbox.folder
        )

    inbox.deliver(account_change=slice_by_seq(account_changes, -10, 500))
    delivered = {
        "account_change": slice_by_seq(account_changes, -10, 500),
        "device_change": [],
    }
    assert_same_rows(
        run_job(), sequential.stream_joined_view_upkeep(inputs | delivered)
    )
    inbox.deliver(
        account_change=slice_by_seq(account_changes, 300), device_change=device_changes
    )
    with stop_at_commit(1, after=True):
        run_job()
    assert_same_rows(run_job(), sequential.stream_joined_view_upkeep(inputs))
    stored_emails = collect_as_dict(
        Store(spark, out_dir).read("account"), "account_id", "email"
    )
    assert stored_emails == sequential.replay_accounts(inputs)


@pytest.mark.parametrize("together", [0, 1001])
def test_chained_and_conflicting_key_changes(
    spark, tmp_path, no_broadcast, monkeypatch, together
):
    monkeypatch.setattr(moves, "WALKED_TOGETHER", together)
    inputs = generate_edge_case_inputs(seed=together)
    input_dir = write_inputs(tmp_path, **inputs)
    effects = StatementEffects.standard(["email"])
    accounts, feed = read_inputs(spark, input_dir, "account", "account_change")
    result = moves.replay_with_key_changes(
        accounts, feed, "account_id", "new_account_id", effects
    )
    assert collect_as_dict(
        result.rows, "account_id", "email"
    ) == sequential.replay_accounts(inputs)


def test_request_is_buffered_until_account_insert_or_timeout(
    spark, tmp_path, out_dir, inbox
):
    name = "stream_requests_await_inserts"
    input_dir = write_inputs(
        tmp_path / "in", account=[{"account_id": 1, "email": "old.ru"}]
    )

    def make_event(seq: int, email: str, hour: float | None) -> dict:
        sent_at = (
            None
            if hour is None
            else datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hour)
        )
        return {
            "seq": seq,
            "op": "insert",
            "account_id": seq,
            "email": email,
            "sent_at": sent_at,
        }

    def run_job(**options) -> dict:
        decisions = JOBS[name](
            spark, input_dir, out_dir, inbox=inbox.folder, wait_hours=10, **options
        )
        return collect_as_dict(decisions, "seq", "status")

    emails = ["old.ru", "edge.com", "slow.ru", "never.ru", "old.org"]
    requests = [make_event(seq, email, 0) for seq, email in enumerate(emails, 1)]
    requests += [make_event(6, "old.ru", None), make_event(7, "never.ru", 5)]
    inbox.deliver(
        device_request=requests, account_change=[make_event(20, "other.ru", 10)]
    )
    expected = {1: "routed", 5: "unrouted", 6: "untimed"}
    assert run_job() == expected
    assert values(Store(spark, out_dir).read(f"waiting/{name}"), "seq") == [2, 3, 4, 7]

    late_request = make_event(8, "old.ru", -(10**6))
    inserts = [
        make_event(21, "edge.com", 10),
        make_event(22, "slow.ru", 10.01),
        make_event(23, "edge.com", 11),
    ]
    inbox.deliver(device_request=[*requests[:3], late_request], account_change=inserts)
    with stop_at_commit(1):
        run_job()
    expected |= {2: "routed_late", 3: "expired", 4: "expired", 8: "routed"}
    assert run_job() == expected
    assert run_job(ended=True) == expected | {7: "expired"}
    store = Store(spark, out_dir)
    assert collect_as_dict(store.read(f"{name}/com"), "seq", "account_id") == {2: 21}
    assert values(store.read(f"rejects/{name}"), "seq") == [3, 4, 5, 6, 7]


def test_pending_requests_are_deduplicated_without_state_store(
    spark, empty_dir, out_dir, inbox
):
    name = "stream_requests_await_inserts"
    sent_at = datetime(2025, 3, 1, tzinfo=UTC)
    for seqs in ([1, 9, 9], [5, 1]):
        inbox.deliver(
            device_request=[
                {"seq": n, "email": "a.ru", "sent_at": sent_at} for n in seqs
            ]
        )
        JOBS[name](spark, empty_dir, out_dir, inbox=inbox.folder)
    assert values(Store(spark, out_dir).read(f"waiting/{name}"), "seq") == [1, 5, 9]
    assert not list(Path(out_dir).rglob("checkpoint/state"))


def test_large_request_batch_is_staged_once_for_all_output_tables(
    spark, tmp_path, out_dir, inbox, no_broadcast, monkeypatch
):
    name = "stream_requests_await_inserts"
    sent_at = datetime(2025, 3, 1, tzinfo=UTC)
    emails = ["old.ru", "old.com", "old.org", "new.ru"]
    accounts = [{"account_id": key, "email": emails[key]} for key in (0, 1)]
    input_dir = write_inputs(tmp_path / "in", account=accounts)
    requests = [
        {"seq": n, "email": emails[n % 4], "sent_at": sent_at} for n in range(1000)
    ]
    inbox.deliver(device_request=requests + requests[:8])
    staged_paths = []
    monkeypatch.setattr(files, "remove_now", lambda _, path: staged_paths.append(path))
    JOBS[name](spark, input_dir, out_dir, inbox=inbox.folder)
    assert count_parquet_rows(staged_paths) < 1.1 * len(requests)

    expected = {
        f"{name}/ru": {"status": "routed", "reason": None, "account_id": 0},
        f"{name}/com": {"status": "routed", "reason": None, "account_id": 1},
        f"rejects/{name}": {
            "status": "unrouted",
            "reason": "unrouted",
            "account_id": None,
        },
        f"waiting/{name}": {"fragment": "ru", "status": None, "reason": None},
    }
    (feed,) = read_inputs(spark, input_dir, "device_request")
    for first_seq, (table, added_columns) in enumerate(expected.items()):
        df = Store(spark, out_dir).read(table)
        assert df.columns == [*feed.columns, *added_columns]
        expected_rows = [
            (seq, *added_columns.values()) for seq in range(first_seq, 1000, 4)
        ]
        assert_same_rows(df.select("seq", *added_columns), expected_rows)
