"""Update the linked device table in its separate database, where only names may change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.statements import assigns, is_op, deduplicate_feed
from tablewarden.operators import mutations, screening
from tablewarden.operators.mutations import Statement
from tablewarden.operators.relational import with_child_aggregates
from tablewarden.plans.staging import stage
from tablewarden.smarthome.model import DEVICE_GUARDS
from tablewarden.smarthome.quotas import LINKED_VIEW
from tablewarden.smarthome.registry import job
from tablewarden.smarthome.run import Run
from tablewarden.sources.feeds import filter_new_rows


@job
def linked_device_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    statements: Sequence[Statement] = (),
    namespace: str | None = None,
) -> DataFrame:
    """Apply the feed's renames to the linked device table, and count each device's updates.

    The table starts as a copy of the stored devices. An entire update is rejected if it assigns
    the key, chip, type or owner, or a name that is too long. The caller's ``statements`` run after
    the feed, under the same constraints. Previously applied feed updates are skipped.
    """
    run = Run(spark, data_dir, out_dir, "linked_device_update", "device_change")
    spec = LINKED_VIEW.child
    guards = DEVICE_GUARDS["linked_table"]
    updates = screening.reject_protected_updates(
        run.input("device_change").filter(is_op("update")), guards
    )
    updates = screening.reject_invalid(updates, spec.only("device_name"), assigns)
    updates = stage(
        deduplicate_feed(
            updates.filter(assigns("device_name") | ~screening.is_accepted())
        )
    )
    if run.pending or statements:
        devices = spec.conform(
            run.table(spec.name if spec.name in run.store else "device")
        )
        new_updates, counters = filter_new_rows(updates, run.store, run.job)
        renames = screening.accepted(new_updates)
        devices = mutations.update_from(
            devices, renames, "device_id", ["device_name"], "seq"
        ).rows
        for statement in statements:
            with run.refusals.attempt(str(statement)):
                devices = statement.apply(devices, guards, spec).rows
        run.commit({spec.name: devices}, counters=counters, screened=new_updates)
    published = spark.table(
        run.publish(spec.name, f"{namespace or run.namespace}_devices", "device")
    )
    return with_child_aggregates(
        published.select(
            "device_id", "device_name", "chip_id", "device_type", "account_id"
        ),
        updates,
        "device_id",
        applied_count=F.count_if(screening.is_accepted()),
        refused_count=F.count(screening.REASON),
    )
