"""Incrementally maintain materialized views, rewriting only the partitions that change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import is_true
from tablewarden.operators import materialized, snapshots
from tablewarden.operators.mutations import CHANGE_TYPE, WriteResult
from tablewarden.operators.relational import lookup, semi_join, union_all
from tablewarden.plans.skew import fits_broadcast
from tablewarden.plans.staging import run_concurrently, stage
from tablewarden.smarthome.model import ACCOUNT, TABLES
from tablewarden.sources.datasets import Dataset
from tablewarden.sources.parts import PART, PartitionLayout, has_capacity, read_parts
from tablewarden.sources.published import PublishedStore
from tablewarden.sources.store import Append, Patch, TableWrite

NAME_VIEW = "device_by_name"
OWNER_VIEW = "device_owners"
LIMIT_VIEW = replace(
    ACCOUNT.only("email", "users_count_limit"), name="account_limit_view"
)
# Accounts left with a duplicate email by a write are quarantined here to keep the view unique.
LIMIT_CONFLICTS = "account_limit_view_conflicts"

Tables = Mapping[str, DataFrame]
Writes = dict[str, TableWrite]
RowGrowthByPartition = Mapping[int, int]


@dataclass(frozen=True)
class MaterializedView:
    """A partitioned, materialized projection of a table. Subclasses implement other view definitions."""

    name: str
    tables: Sequence[str]
    layout: PartitionLayout

    def build(self, store: PublishedStore, tables: Tables) -> Writes:
        """Build the full view from ``tables`` and return the writes to commit."""
        return {self.name: self.lay_out(store, tables[self.tables[0]])}

    def lay_out(self, store: PublishedStore, df: DataFrame) -> Dataset:
        """Write ``df`` as a new version of the view, recomputing the partition boundaries."""
        return self.layout.write(df, store.folder(self.name))

    def refresh(self, store: PublishedStore, changes: Tables) -> Writes | None:
        """Rewrite the partitions affected by ``changes``, or return None if a full ``build`` is needed."""
        dataset = store.folders(self.name)
        if dataset.cuts is None:
            return None
        delta, growth = materialized.aggregate_delta_by_partition(
            self._delta(store, changes), self.layout, dataset
        )
        if not has_capacity(dataset, growth):
            return None
        return self._rewrite(store, delta, growth) if growth else {}

    def _delta(self, store: PublishedStore, changes: Tables) -> DataFrame:
        return materialized.changes_to_delta(changes[self.tables[0]])

    def _rewrite(
        self, store: PublishedStore, delta: DataFrame, growth: RowGrowthByPartition
    ) -> Writes:
        dataset = store.folders(self.name)
        folder = store.folder(self.name)
        refreshed = materialized.refresh_partitions(
            read_parts(store.spark, dataset, growth), delta
        )
        return {
            self.name: self.layout.overwrite_dealt(dataset, refreshed, growth, folder)
        }


class _UserLimitsView(MaterializedView):
    """The user limits view. All rows for an email are in a single partition or in the conflicts table."""

    def build(self, store: PublishedStore, tables: Tables) -> Writes:
        unique, conflicts = self._apart(tables["account"])
        return {self.name: self.lay_out(store, unique), LIMIT_CONFLICTS: conflicts}

    def _rewrite(
        self, store: PublishedStore, delta: DataFrame, growth: RowGrowthByPartition
    ) -> Writes:
        dataset = store.folders(self.name)
        folder = store.folder(self.name)
        existing = read_parts(store.spark, dataset, growth).drop(PART)
        if LIMIT_CONFLICTS in store:
            existing = union_all([existing, store.read(LIMIT_CONFLICTS)])
        unique, conflicts = self._apart(
            stage(materialized.apply_delta(existing, delta, "_copy"))
        )
        partitioned = self.layout.with_part(unique, dataset)
        updated_dataset = self.layout.overwrite(dataset, partitioned, growth, folder)
        return {self.name: updated_dataset, LIMIT_CONFLICTS: conflicts}

    def _apart(self, df: DataFrame) -> list[DataFrame]:
        flagged = materialized.flag_unique_conflicts(df, "email", "_conflict")
        flagged = stage(flagged.select(*self.layout.columns, "_conflict"))
        return [
            flagged.filter(predicate).drop("_conflict")
            for predicate in ("NOT _conflict", "_conflict")
        ]


class _DeviceOwnersView(MaterializedView):
    """A view that joins devices to their owners' emails."""

    _DEVICE = ("account_id", "device_id", "device_name", "device_type")
    _OWNER = ("account_id", "email")

    def build(self, store: PublishedStore, tables: Tables) -> Writes:
        devices = tables["device"].select(*self._DEVICE)
        owners = tables["account"]
        joined = lookup(devices, owners.select(*self._OWNER), "account_id", "inner")
        return {self.name: self.lay_out(store, stage(joined))}

    def _delta(self, store: PublishedStore, changes: Tables) -> DataFrame:
        def build_join_side(
            table: str, columns: Sequence[str]
        ) -> materialized.JoinSide:
            return materialized.JoinSide(
                store.read(table).select(*columns), changes.get(table)
            )

        join_sides = build_join_side("device", self._DEVICE), build_join_side(
            "account", self._OWNER
        )
        return materialized.compute_join_delta(*join_sides, "account_id")


# Ordering by a hash of device_id lets a very common name or a large account span several partitions.
# Unlike the raw ID, the hash also keeps new rows from concentrating in the last of those partitions.
_NAME_LAYOUT = PartitionLayout(
    columns=("device_name", "device_type", "powered_by"),
    order=("device_name", "xxhash64(device_id)"),
)
_OWNER_LAYOUT = PartitionLayout(
    columns=("account_id", "device_id", "email", "device_name", "device_type"),
    order=("xxhash64(account_id)", "xxhash64(device_id)"),
)
VIEWS = {
    view.name: view
    for view in (
        MaterializedView(NAME_VIEW, ["device"], _NAME_LAYOUT),
        _UserLimitsView(
            LIMIT_VIEW.name, ["account"], PartitionLayout(LIMIT_VIEW.names, ["email"])
        ),
        _DeviceOwnersView(OWNER_VIEW, ["account", "device"], _OWNER_LAYOUT),
    )
}


def to_patch(result: WriteResult, key: str) -> Patch:
    """Convert a write result with one transition per key to a patch, avoiding a full table rewrite."""
    images = result.changes().filter(F.col(CHANGE_TYPE) != "update_before")
    return Patch(key, images, removed=F.col(CHANGE_TYPE) == "delete")


def patch_if_large(df: DataFrame, patch: Patch) -> TableWrite:
    """Return the patch for a large table (merge-on-read), or apply it to a small one for cheaper reads."""
    return _apply_patch(df, patch) if fits_broadcast(df) else patch


def with_view_updates(
    store: PublishedStore,
    tables: Mapping[str, TableWrite | WriteResult],
    as_patches: bool = False,
) -> Writes:
    """Extend a commit's table writes with updates to the affected materialized views in the store.

    A ``WriteResult``, ``Patch`` or ``Append`` refreshes a view from its before and after images,
    rewriting only the affected partitions. For a table overwritten without images, changes are found
    by comparing key bucket digests. If most buckets differ, or a partition would grow too large, the
    view is rebuilt. A ``WriteResult`` overwrites its table, or patches it if ``as_patches`` is set.
    An ``Append`` to a patched model table would force a rewrite, so it is converted to another patch;
    its keys must be new.
    """
    stored_views = [
        view
        for view in VIEWS.values()
        if view.name in store and view.name not in tables
    ]
    affected_views = [view for view in stored_views if tables.keys() & view.tables]
    base_tables = {table for view in affected_views for table in view.tables}
    resolved = {
        name: _resolve_table_change(store, name, tables[name], as_patches)
        for name in base_tables & tables.keys()
    }

    def refresh_or_rebuild(view: MaterializedView) -> Writes:
        changes = {
            name: resolved[name].changes for name in view.tables if name in resolved
        }
        has_images = all(images is not None for images in changes.values())
        if has_images and (refreshed := view.refresh(store, changes)) is not None:
            return refreshed
        base_dfs = {
            name: resolved[name].rows if name in resolved else store.read(name)
            for name in base_tables
        }
        return view.build(store, base_dfs)

    writes = {**tables, **{name: change.write for name, change in resolved.items()}}
    for name, write in writes.items():
        if isinstance(write, WriteResult):
            writes[name] = (
                to_patch(write, TABLES[name].key) if as_patches else write.rows
            )
        elif isinstance(write, Append) and name in TABLES and store.is_patched(name):
            new_rows = (
                write.rows.read(store.spark)
                if isinstance(write.rows, Dataset)
                else write.rows
            )
            writes[name] = Patch(TABLES[name].key, new_rows)
    for view_writes in run_concurrently(
        store.spark, refresh_or_rebuild, affected_views
    ):
        writes.update(view_writes)
    if LIMIT_VIEW.name in tables and LIMIT_CONFLICTS in store:
        writes[LIMIT_CONFLICTS] = store.read(LIMIT_CONFLICTS).limit(0)
    return writes


class _TableChange(NamedTuple):
    """A ``write`` staged for reuse, the table's resulting ``rows``, and change images if available."""

    write: TableWrite | WriteResult
    rows: DataFrame
    changes: DataFrame | None


def _resolve_table_change(
    store: PublishedStore, table: str, write: TableWrite | WriteResult, as_patch: bool
) -> _TableChange:
    if isinstance(write, WriteResult):
        # A write committed as a patch may have been computed on only a subset of the table's rows.
        write = write.staged()
        patched = _apply_patch(store.read(table), to_patch(write, TABLES[table].key))
        return _TableChange(write, patched if as_patch else write.rows, write.changes())
    if isinstance(write, Patch):
        write = replace(write, rows=stage(write.rows))
        existing = store.read(table)
        before = stage(semi_join(existing, write.rows, write.key, unique=True))
        images = _union_change_images(
            delete=before, insert=_apply_patch(before.limit(0), write)
        )
        return _TableChange(write, _apply_patch(existing, write), images)
    source = write.rows if isinstance(write, Append) else write
    dataset = source if isinstance(source, Dataset) else store.write(table, source)
    new_df = dataset.read(store.spark)
    if isinstance(write, Append):
        return _TableChange(
            Append(dataset),
            union_all([store.read(table), new_df]),
            _union_change_images(insert=new_df),
        )
    before, after, diff_ratio = snapshots.find_diff_candidates(
        store.read(table), new_df, TABLES[table].key
    )
    return _TableChange(
        dataset,
        new_df,
        None if diff_ratio > 0.5 else _union_change_images(delete=before, insert=after),
    )


def _apply_patch(df: DataFrame, patch: Patch) -> DataFrame:
    upserts = patch.rows.filter(~is_true(F.lit(patch.removed)))
    return union_all([df.join(patch.rows, patch.key, "left_anti"), upserts]).select(
        df.columns
    )


def _union_change_images(**images_by_type: DataFrame) -> DataFrame:
    return union_all(
        df.withColumn(CHANGE_TYPE, F.lit(change_type))
        for change_type, df in images_by_type.items()
    )
