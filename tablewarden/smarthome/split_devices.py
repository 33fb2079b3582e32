"""Devices partitioned vertically into an info fragment and a parameters fragment.

Both fragments are bucketed on the join key, so joining them requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.conditions import remainder_is
from tablewarden.functions.statements import assigns, is_op, deduplicate_feed
from tablewarden.operators import screening
from tablewarden.operators.defaults import fill_omitted
from tablewarden.operators.fragments import Parts
from tablewarden.operators.mutations import Statement
from tablewarden.operators.replay import StatementEffects, compute_net_changes
from tablewarden.plans.staging import run_concurrently, stage
from tablewarden.smarthome.model import DEVICE, DEVICE_FRAGMENTS
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.datasets import Dataset, estimate_bucket_count
from tablewarden.sources.store import Append

FULL_DEVICE_SPEC = DEVICE.only(*DEVICE_FRAGMENTS.columns)
DEVICE_FRAGMENT_TABLES = {name: f"{name}/device" for name in DEVICE_FRAGMENTS.groups}
FULL_DEVICES_VIEW = "SELECT * FROM {info} AS i JOIN {parameters} AS p USING (device_id)"

# Statements that clean up names and descriptions, used by default if the caller provides none.
RELABEL_STATEMENTS = (
    Statement(
        "update",
        "device_name = 'Device' AND powered_by",
        {"device_name": "chip_id", "description": "device_name"},
    ),
    Statement("update", "device_type = 2", {"device_name": "device_name || ' light'"}),
    Statement(
        "update", "device_type = 1", {"description": "'Broken'", "powered_by": "false"}
    ),
    Statement("delete", "device_type = 3 AND description = ''"),
)


def _split_devices(run: Run) -> None:
    """Overwrite both fragments with the current devices."""
    devices = run.source("device")
    fragments = DEVICE_FRAGMENTS.split(devices)
    num_buckets = estimate_bucket_count(devices)

    def write_fragment(name: str) -> Dataset:
        return run.store.write(
            DEVICE_FRAGMENT_TABLES[name],
            fragments[name],
            DEVICE_FRAGMENTS.key,
            num_buckets,
        )

    run.store.commit(
        dict(
            zip(
                DEVICE_FRAGMENT_TABLES.values(),
                run_concurrently(run.spark, write_fragment, DEVICE_FRAGMENT_TABLES),
            )
        )
    )


def load_device_fragments(run: Run) -> Parts:
    """Read the fragments, creating them from the device table on first use."""
    if any(table not in run.store for table in DEVICE_FRAGMENT_TABLES.values()):
        _split_devices(run)
    return {name: run.table(table) for name, table in DEVICE_FRAGMENT_TABLES.items()}


def _key_by_table_name(fragments: Parts) -> dict[str, DataFrame]:
    return {DEVICE_FRAGMENT_TABLES[name]: df for name, df in fragments.items()}


def reconcile_device_fragments(info: DataFrame, parameters: DataFrame) -> DataFrame:
    """Reconcile independently written fragments to find devices missing from either one.

    ``state`` is ``whole``, ``info_only`` or ``parameters_only``; the view shows only ``whole`` rows.
    """
    devices = DEVICE_FRAGMENTS.reconcile({"info": info, "parameters": parameters})
    return devices.select("device_id", "state", "device_name", "chip_id", "device_type")


@job
def device_halves_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Partition devices across two databases, then update, delete and read them as one table.

    Even ids get the description ``Broken``, which rewrites only the info fragment. An update to
    the power source is rejected. All broken devices are then deleted from both fragments. Their
    join is exposed as ``device_view``, which reflects subsequent writes to the fragments.
    """
    run = Run(spark, data_dir, out_dir, "device_halves_lifecycle")
    _split_devices(run)
    key = F.col("device_id")
    for condition, assignments in (
        (remainder_is(key, 2), {"description": "Broken"}),
        (key == 1, {"powered_by": False}),
    ):
        with run.refusals.attempt(f"assign {', '.join(assignments)} in the halves"):
            updated = DEVICE_FRAGMENTS.update(
                load_device_fragments(run), condition, assignments
            )
            run.store.commit(_key_by_table_name(updated))
    is_broken = F.col("description") == "Broken"
    run.commit(
        _key_by_table_name(
            DEVICE_FRAGMENTS.delete(load_device_fragments(run), is_broken)
        )
    )

    namespace = run.create_database(namespace or run.namespace)
    table_names = {
        name: run.publish(table, f"{namespace}_{name}", "device")
        for name, table in DEVICE_FRAGMENT_TABLES.items()
    }
    return run.store.publish_view(
        f"{namespace}.device_view", FULL_DEVICES_VIEW, **table_names
    )


@job
def split_device_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append imported rows to both fragments using their supplied keys, and return all devices.

    Rows are validated before splitting and the commit is atomic, so a device is written to both
    fragments or to neither.
    """
    run = Run(spark, data_dir, out_dir, "split_device_insert", "device_import")
    if run.pending:
        inserts = fill_omitted(run.input("device_import"), FULL_DEVICE_SPEC)
        inserts = stage(
            DEVICE_FRAGMENTS.screen_inserts(
                load_device_fragments(run), inserts, FULL_DEVICE_SPEC, "line_id"
            )
        )
        inserts_by_table = _key_by_table_name(
            DEVICE_FRAGMENTS.split(
                FULL_DEVICE_SPEC.conform(screening.accepted(inserts))
            )
        )
        run.commit(
            {table: Append(df) for table, df in inserts_by_table.items()},
            screened=inserts,
        )
    return DEVICE_FRAGMENTS.assemble(load_device_fragments(run))


@job
def split_device_apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed's updates to the info fragment and deletes to both, and return all devices.

    The entire update is rejected if it assigns the key, a parameter or a string that is too long.
    """
    run = Run(spark, data_dir, out_dir, "split_device_apply_changes", "device_change")
    if run.pending:
        writable_columns = DEVICE_FRAGMENTS.groups["info"]
        feed = run.input("device_change").filter(is_op("update", "delete"))
        feed = screening.reject_protected_updates(feed, DEVICE_FRAGMENTS.guards)
        feed = screening.reject_invalid(feed, DEVICE.only(*writable_columns), assigns)
        net_changes = compute_net_changes(
            screening.accepted(feed),
            "device_id",
            StatementEffects.without_inserts(writable_columns),
        )
        fragments = {
            name: net_changes.apply(df).rows
            for name, df in load_device_fragments(run).items()
        }
        run.commit(
            _key_by_table_name(fragments),
            screened=deduplicate_feed(screening.rejected(feed)),
        )
    return DEVICE_FRAGMENTS.assemble(load_device_fragments(run))


@job
def split_device_write_where(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    statements: Sequence[Statement] = RELABEL_STATEMENTS,
) -> DataFrame:
    """Run update and delete statements on the stored fragments, and return all devices.

    Statements are applied sequentially, and their conditions and values may reference both
    fragments. The entire update is rejected if it assigns the key, a parameter or a string that is
    too long, so updates only write the info fragment. A delete removes the same keys from both.
    All changes are committed atomically.
    """
    run = Run(spark, data_dir, out_dir, "split_device_write_where")
    fragments = dict(load_device_fragments(run))
    datasets = {}
    for statement in statements:
        condition, changed = statement.condition, {}
        with run.refusals.attempt(str(statement)):
            if statement.op == "update":
                changed = DEVICE_FRAGMENTS.update(
                    fragments, condition, statement.assignments, FULL_DEVICE_SPEC
                )
            else:
                changed = DEVICE_FRAGMENTS.delete(fragments, condition)
        for name, df in changed.items():
            datasets[name] = run.store.write(DEVICE_FRAGMENT_TABLES[name], df)
            fragments[name] = datasets[name].read(spark)
    run.commit(
        {DEVICE_FRAGMENT_TABLES[name]: dataset for name, dataset in datasets.items()}
    )
    return DEVICE_FRAGMENTS.assemble(load_device_fragments(run))


@job
def stored_halves_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List every device in the stored fragments, and whether it is present in both or only one."""
    return reconcile_device_fragments(
        **load_device_fragments(Run(spark, data_dir, out_dir, "stored_halves_audit"))
    )
