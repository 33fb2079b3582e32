"""A versioned Parquet table store with atomic multi-table commits.

Plain Parquet has no multi-table transactions and cannot overwrite a table that is being read.
Jobs therefore write to new folders, then create a small JSON manifest that records each table's
folders and each key counter's value. A job that fails before creating the manifest has no visible
effect. Files are never overwritten or deleted, so earlier versions remain readable.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.errors import ConcurrentCommitError
from tablewarden.functions.conditions import is_true
from tablewarden.plans.skew import (
    fits_broadcast,
    estimate_input_bytes,
    prefilter_by_keys,
)
from tablewarden.plans.staging import run_concurrently
from tablewarden.session import disable_union_output_partitioning
from tablewarden.sources import files
from tablewarden.sources.datasets import Dataset, write_dataset

log = logging.getLogger(__name__)

# Compact a table once it has this many patches, or they reach this fraction of its size.
MOST_PATCHES = 32
PATCH_SHARE = 0.25

_REMOVED = "_removed"
_VERSION = "_version"


@dataclass(frozen=True)
class Append:
    """Rows to append to a table, which is created if it does not exist."""

    rows: DataFrame | Dataset


@dataclass(frozen=True)
class Patch:
    """A small set of upserts and deletes, merged on read to avoid rewriting a large table.

    ``rows`` contains one row per key to upsert. Rows where ``removed`` is true are tombstones:
    they delete the stored row and need only the key column.
    """

    key: str
    rows: DataFrame
    removed: Column | bool = False


TableWrite = DataFrame | Dataset | Append | Patch


@dataclass(frozen=True)
class _Table:
    data: Dataset
    patch: Dataset | None = None
    key: str | None = None

    def read(self, spark: SparkSession, batch: DataFrame | None = None) -> DataFrame:
        base_df = self.data.read(spark)
        if self.patch is None:
            return base_df
        if batch is not None:
            base_df = prefilter_by_keys(base_df, batch, [self.key])
        patch_df = self.patch.read(spark)
        latest_df = patch_df.groupBy(self.key).agg(
            F.max_by(F.struct("*"), _VERSION).alias("row")
        )
        upserts_df = (
            latest_df.select("row.*").filter(~F.col(_REMOVED)).select(base_df.columns)
        )
        return (
            base_df.join(patch_df, self.key, "left_anti")
            .select(base_df.columns)
            .union(upserts_df)
        )


@dataclass(frozen=True)
class _Version:
    number: int = 0
    tables: Mapping[str, _Table] = field(default_factory=dict)
    counters: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> _Version:
        manifest = json.loads(text)
        tables = {
            name: _Table(
                Dataset(**table["data"]),
                table["patch"] and Dataset(**table["patch"]),
                table["key"],
            )
            for name, table in manifest["tables"].items()
        }
        return cls(manifest["number"], tables, manifest["counters"])


class Store:
    """Named tables and counters under a root folder, at the latest or a given version.

    Only one writer at a time is supported. A concurrent writer fails on commit.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        disable_union_output_partitioning(spark)
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._state = _Version()
        version = self._latest_version() if version is None else version
        if version:
            self._state = _Version.parse(
                files.read_text(spark, self._version_file(version))
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._state.number

    @property
    def table_names(self) -> list[str]:
        """The names of all tables, sorted."""
        return sorted(self._state.tables)

    @property
    def paths(self) -> set[str]:
        """The data paths referenced by this version. A retention policy must not delete them."""
        tables = self._state.tables.values()
        datasets = [
            dataset
            for table in tables
            for dataset in (table.data, table.patch)
            if dataset
        ]
        return {path for dataset in datasets for path in dataset.paths}

    def __contains__(self, name: str) -> bool:
        return name in self._state.tables

    def counter(self, name: str) -> int | None:
        """Return a counter's value, or None if it was never set."""
        return self._state.counters.get(name)

    def read(self, name: str, for_batch: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of a table. Later commits don't affect the returned DataFrame.

        With ``for_batch``, a patched table may omit rows whose key is not in that batch, to avoid
        merging them with the patches.
        """
        return self._table(name).read(self.spark, for_batch)

    def dataset(self, name: str) -> Dataset:
        """Return a table as a single folder, copying it only if it has patches or several paths."""
        table = self._table(name)
        if table.patch is None and len(table.data.paths) == 1:
            return table.data
        return self.write(name, self.read(name))

    def folder(self, name: str) -> str:
        """Return the folder for a table's files."""
        return f"{self.root}/tables/{name}"

    def write(
        self, name: str, rows: DataFrame, bucket_by: str | None = None, buckets: int = 0
    ) -> Dataset:
        """Write a table's data files without committing them, preserving any existing bucketing."""
        if name in self and (existing := self._table(name).data).bucket_by:
            bucket_by = existing.bucket_by
            buckets = existing.buckets
        return write_dataset(rows, self.folder(name), bucket_by, buckets)

    def commit(
        self,
        tables: Mapping[str, TableWrite],
        counters: Mapping[str, int] | None = None,
    ) -> None:
        """Write all ``tables`` concurrently, then commit them and the counters atomically.

        A plain DataFrame or Dataset replaces the table of that name.
        """
        new_tables = run_concurrently(
            self.spark, lambda entry: self._prepare(*entry), tables.items()
        )
        state = _Version(
            self.version + 1,
            {**self._state.tables, **dict(zip(tables, new_tables))},
            {**self._state.counters, **(counters or {})},
        )
        manifest_json = json.dumps(dataclasses.asdict(state), indent=1)
        try:
            files.create_text_file(
                self.spark, self._version_file(state.number), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} is already at version {state.number}."
            ) from error
        self._state = state
        log.info(
            "%s is at version %d, with new %s.", self.root, state.number, sorted(tables)
        )

    def _version_file(self, number: int) -> str:
        return f"{self.root}/versions/{number:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by binary search.

        Version numbers are contiguous, so there is no need to list every manifest.
        """

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _table(self, name: str) -> _Table:
        if name not in self:
            raise KeyError(f"{self.root} has no table {name}.")
        return self._state.tables[name]

    def _prepare(self, name: str, write: TableWrite) -> _Table:
        match write:
            case Append(rows) if name in self:
                return self._appended(name, rows)
            case Append(rows):
                return self._prepare(name, rows)
            case Patch():
                return self._with_patch(name, write)
            case Dataset():
                return _Table(write)
        return _Table(self.write(name, write))

    def _appended(self, name: str, added: DataFrame | Dataset) -> _Table:
        table = self._table(name)
        existing_df = self.read(name)
        new_df = added.read(self.spark) if isinstance(added, Dataset) else added
        combined_df = existing_df.unionByName(new_df)
        if table.patch or combined_df.dtypes != existing_df.dtypes:
            return _Table(self.write(name, combined_df))
        if (
            not isinstance(added, Dataset)
            or table.data.bucket_by
            or new_df.dtypes != existing_df.dtypes
        ):
            added = self.write(name, _cast_to_table_schema(existing_df, new_df))
        return _Table(table.data + added)

    def _with_patch(self, name: str, patch: Patch) -> _Table:
        table = self._table(name)
        if table.key not in (None, patch.key):
            raise ValueError(f"{name} is patched by {table.key}, not by {patch.key}.")
        base_df = table.data.read(self.spark)
        metadata_columns = {_REMOVED: F.lit(False), _VERSION: F.lit(self.version)}
        changes_df = patch.rows.withColumns(
            {**metadata_columns, _REMOVED: is_true(F.lit(patch.removed))}
        )
        new_patch = write_dataset(
            _cast_to_table_schema(base_df.withColumns(metadata_columns), changes_df),
            self.folder(name),
        )
        patched = _Table(
            table.data, table.patch + new_patch if table.patch else new_patch, patch.key
        )

        patch_df = patched.patch.read(self.spark)
        exceeds_size_ratio = estimate_input_bytes(
            patch_df
        ) > PATCH_SHARE * estimate_input_bytes(base_df)
        if (exceeds_size_ratio and not fits_broadcast(patch_df)) or len(
            patched.patch.paths
        ) >= MOST_PATCHES:
            return _Table(self.write(name, patched.read(self.spark)))
        return patched


def _cast_to_table_schema(table: DataFrame, rows: DataFrame) -> DataFrame:
    source_columns = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        [
            f"CAST({source_columns.get(name, 'NULL')} AS {dtype}) AS `{name}`"
            for name, dtype in table.dtypes
        ]
    )
