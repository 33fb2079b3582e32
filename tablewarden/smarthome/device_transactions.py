"""Transaction processing and read isolation checks for the device table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.statements import is_op, deduplicate_feed
from tablewarden.operators import mutations, screening, snapshots, transactions
from tablewarden.operators.keys import KeyAssignment, assign_keys, assign_sequence_keys
from tablewarden.operators.open_transactions import merge_pending_writes
from tablewarden.operators.relational import (
    lookup,
    semi_join,
    union_all,
    with_match_flag,
)
from tablewarden.operators.replay import StatementEffects, replay
from tablewarden.plans.skew import filter_to_batch_range
from tablewarden.plans.staging import new_staging_path, stage
from tablewarden.smarthome.inputs import read_input, read_inputs
from tablewarden.smarthome.model import (
    DEFAULT_NAME,
    DEVICE,
    DEVICE_GUARDS,
    DEVICE_VALUES,
)
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.store import Append, Patch

UNCHECKED_DEVICE = DEVICE.alter("device_type", dtype="int")

_OUTCOMES_TABLE = "transaction_keys"


def _unguarded_effects() -> StatementEffects:
    return StatementEffects.standard(DEVICE.without("device_id").names)


@job
def transaction_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the committed transactions to the device table in commit order.

    Rolled-back and open transactions do not affect the table. Values are not validated. The feed
    may arrive in consecutive or overlapping batches: an open transaction is buffered until a
    later batch ends it, and no transaction is applied twice.
    """
    run = Run(spark, data_dir, out_dir, "transaction_replay", "device_change")
    if run.pending:
        progress = merge_pending_writes(run.input("device_change"), run.store, run.job)
        effects = _unguarded_effects()
        order = transactions.COMMIT_ORDER
        result = replay(
            run.table("device"), progress.committed, "device_id", effects, order
        )
        run.commit({"device": result, **progress.tables}, counters=progress.counters)
    return run.table("device")


def _assign_insert_keys(run: Run, inserts: DataFrame) -> KeyAssignment:
    """Assign keys to new inserts. Buffered inserts keep the key they were assigned on arrival."""
    inserts = inserts.drop("device_id")
    last_key = run.last_key(DEVICE)
    if _OUTCOMES_TABLE not in run.store:
        return assign_keys(inserts, "device_id", "seq", last_key)
    assigned_keys = filter_to_batch_range(
        run.table(_OUTCOMES_TABLE), inserts, "seq"
    ).select("seq", "device_id")
    inserts = stage(lookup(inserts, assigned_keys, "seq"))
    return assign_sequence_keys(
        inserts, "device_id", "seq", F.isnull("device_id"), last_key
    )


def _find_superseded_inserts(run: Run, committed_inserts: DataFrame) -> DataFrame:
    """Return the stored inserts that share a chip ID with an earlier, newly committed insert."""
    first_seq_by_chip = committed_inserts.groupBy("chip_id").agg(
        F.min("seq").alias("first_seq")
    )
    conflicts = lookup(
        run.table(_OUTCOMES_TABLE).filter("status = 'stored'"),
        first_seq_by_chip,
        "chip_id",
        "inner",
    )
    superseded = conflicts.filter("first_seq < seq").drop("first_seq", screening.STATUS)
    return stage(
        screening.reject_where(superseded, F.lit(True), "duplicate", "chip_id_unique")
    )


def _store_inserts(run: Run) -> None:
    feed = run.input("device_change").filter(~is_op("update", "delete"))
    progress = merge_pending_writes(feed, run.store, run.job)
    is_resumed = _OUTCOMES_TABLE in run.store
    inserts = stage(
        deduplicate_feed(
            transactions.with_transaction_ends(progress.writes, progress.ends)
        )
    )
    inserts, last_key = _assign_insert_keys(run, inserts)
    inserts = screening.reject_where(inserts, F.isnull("end_seq"), "open")
    inserts = screening.reject_where(inserts, ~F.col("committed"), "rolled_back")
    inserts = screening.reject_invalid(inserts, DEVICE_VALUES)

    superseded = (
        _find_superseded_inserts(run, screening.accepted(inserts))
        if is_resumed
        else inserts.limit(0)
    )
    devices = run.table("device").join(superseded, "device_id", "left_anti")
    inserts = screening.reject_duplicates(inserts, ["chip_id"], "seq", devices)
    inserts = stage(screening.finalize_status(inserts, "stored"))
    new_devices = screening.accepted(inserts)
    validated = union_all([inserts, superseded])
    outcomes = validated.select(
        "seq", "txn_id", "device_id", "chip_id", screening.STATUS
    )
    tables = {
        "device": Append(DEVICE.conform(new_devices)),
        _OUTCOMES_TABLE: outcomes,
        **progress.tables,
    }
    if is_resumed:
        changes = DEVICE.conform(union_all([new_devices, superseded]), screening.REASON)
        tables["device"] = Patch("device_id", changes, removed=~screening.is_accepted())
        tables[_OUTCOMES_TABLE] = Patch("seq", outcomes)
    completed = validated.filter("status != 'open'")
    run.commit(tables, {"device": last_key}, progress.counters, screened=completed)


@job
def transaction_identity_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign an identity key to each transactional insert on arrival, and store the committed ones.

    Keys follow arrival order and are never reused, so rollbacks leave gaps. Returns every insert
    so far as ``stored``, ``rolled_back``, ``open``, ``invalid`` or ``duplicate``. A rejected
    insert does not affect the rest of its transaction.

    An open insert keeps its key until a later batch ends its transaction. Among committed inserts
    with the same chip ID, the first to arrive is kept, even if another was stored in the meantime.
    The resulting table is therefore independent of how the feed is split into batches.
    """
    run = Run(spark, data_dir, out_dir, "transaction_identity_keys", "device_change")
    if run.pending:
        _store_inserts(run)
    return run.table(_OUTCOMES_TABLE)


@job
def transaction_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction separately against stored devices, and report its first failure."""
    devices, feed = read_inputs(spark, data_dir, "device", "device_change")
    guards = DEVICE_GUARDS["device_table"]
    return transactions.validate_transactions(feed, devices, "device_id", guards)


@job
def transaction_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that access a device with an uncommitted write from another transaction.

    With row locks, they would have blocked until ``held_until``. Without locks, they read a dirty
    row, which was never committed unless ``holder_committed`` is true.
    """
    return transactions.find_write_conflicts(
        read_input(spark, data_dir, "device_change"), "device_id"
    )


@job
def device_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored devices with a later read that sees the whole feed, committed or not.

    ``changed`` rows are dirty or non-repeatable reads, and ``added`` rows are phantom reads.
    """
    devices, feed = read_inputs(spark, data_dir, "device", "device_change")
    # Only devices referenced by the feed can differ between the two reads.
    before = semi_join(devices, feed, "device_id")
    after = replay(before, feed, "device_id", _unguarded_effects()).rows
    return _format_changes(snapshots.diff(before, after, "device_id"))


@job
def committed_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    buckets: int = snapshots.BUCKETS,
) -> DataFrame:
    """Replay the committed transactions, and compare the stored device table before and after.

    The comparison does not use the feed. It computes digests of both versions per key bucket and
    joins only the buckets that differ. Set ``buckets`` higher than the number of devices that may
    have changed.
    """
    out_dir = out_dir or new_staging_path(spark, "committed_snapshot_diff")
    transaction_replay(spark, data_dir, out_dir)
    run = Run(spark, data_dir, out_dir, "transaction_replay", "device_change")
    versions = run.table_before("device"), run.table_after("device")
    return _format_changes(snapshots.diff_by_digests(*versions, "device_id", buckets))


def _format_changes(differences: DataFrame) -> DataFrame:
    return differences.selectExpr(
        "device_id",
        mutations.CHANGE_TYPE,
        "array_join(changed_columns, ',') AS changed_columns",
        "before.device_name AS name_before",
        "after.device_name AS name_after",
    )


def _summarize_snapshot(label: str, devices: DataFrame) -> DataFrame:
    return devices.groupBy(F.lit(label).alias("reading"), "device_type").agg(
        F.count("*").alias("device_count"),
        F.count_if(F.col("device_name") == DEFAULT_NAME).alias("default_named"),
    )


@job
def stable_snapshot_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count devices in a snapshot before and after two writes commit, and in the live table.

    The snapshot is a zero-copy reference to the live table's files at the time it is taken. It
    remains stable because later writes go to new files.
    """
    run = Run(spark, data_dir, out_dir, "stable_snapshot_report")
    store = run.store
    feed = run.input("device_change")
    dataset = store.write("live_device", UNCHECKED_DEVICE.conform(run.source("device")))
    store.commit({"live_device": dataset, "device_snapshot": dataset})
    initial_summary = stage(_summarize_snapshot("first", store.read("device_snapshot")))

    live_devices = with_match_flag(
        store.read("live_device"), feed.filter(is_op("update")), "device_id", "hit"
    )
    renamed = mutations.update(live_devices, F.col("hit"), {"device_name": "my device"})
    store.commit({"live_device": renamed.rows.drop("hit")})
    new_devices = UNCHECKED_DEVICE.conform(
        deduplicate_feed(feed.filter(is_op("insert")))
    )
    store.commit({"live_device": Append(new_devices)})

    later_reads = {"repeated": "device_snapshot", "live": "live_device"}
    return union_all(
        [
            initial_summary,
            *[
                _summarize_snapshot(label, store.read(table))
                for label, table in later_reads.items()
            ],
        ]
    )
