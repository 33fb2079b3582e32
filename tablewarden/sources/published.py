"""A store that keeps its published Spark catalog tables and views in sync with each commit.

Each published table has a *pin*: a snapshot table over the same files, whose name changes when
the files do. Views are defined over pins, so a single statement switches a view to the next store
version and a multi-table view never exposes a partial commit.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewarden.sources import catalog, files
from tablewarden.sources.datasets import Dataset
from tablewarden.sources.store import Store, TableWrite


class PublishedStore(Store):
    """A store that tracks its published tables and views and refreshes them after each commit.

    If a job fails between the commit and the refresh, the catalog stays on the previous version
    until the store is reopened. Entries that are missing from the catalog or now owned by another
    store are skipped.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._records = 0
        self._published = {"tables": {}, "views": {}}
        while files.exists(spark, self._record_file(self._records + 1)):
            self._records += 1
        if self._records:
            self._published = json.loads(
                files.read_text(spark, self._record_file(self._records))
            )
            self._refresh(self.table_names)

    def commit(
        self,
        tables: Mapping[str, TableWrite],
        counters: Mapping[str, int] | None = None,
    ) -> None:
        """Commit, then refresh the catalog entries that depend on any of ``tables``."""
        super().commit(tables, counters)
        self._refresh(tables)

    def is_patched(self, name: str) -> bool:
        """Return whether a table exists and has uncompacted patches."""
        return name in self and self._table(name).patch is not None

    def folders(self, name: str) -> Dataset:
        """Return a table as plain Parquet folders.

        Data is copied only if the table is patched or spans multiple paths that are not all under
        the store root.
        """
        table = self._table(name)
        if table.patch is None and all(
            path.startswith(self.root) for path in table.data.paths
        ):
            return table.data
        return self.dataset(name)

    def publish_table(self, name: str, table: str) -> None:
        """Publish a stored table as the external table ``database.name`` and keep it in sync."""
        self._remember("tables", name, table)
        self._show([name])

    def publish_view(self, name: str, query: str, **tables: str) -> DataFrame:
        """Publish and return a view. Query ``{placeholders}`` refer to published ``tables``."""
        self._remember("views", name, {"query": query, "tables": tables})
        return self._define(name)

    def _record_file(self, number: int) -> str:
        return f"{self.root}/published/{number}.json"

    def _remember(self, kind: str, name: str, entry: object) -> None:
        if self._published[kind].get(name) != entry:
            self._published[kind][name] = entry
            self._records += 1
            record_json = json.dumps(self._published, indent=1)
            files.create_text_file(
                self.spark, self._record_file(self._records), record_json
            )

    def _pin(self, name: str) -> str:
        table = self._table(self._published["tables"][name])
        signature = [
            [*dataset.paths, dataset.schema]
            for dataset in (table.data, table.patch)
            if dataset
        ]
        return f"{self._pin_prefix(name)}{_digest(signature)}"

    def _pin_prefix(self, name: str) -> str:
        return f"{name.lower()}_at_{_digest(self.root)}"

    def _pins(self, name: str) -> set[str]:
        """Return all of a table's pins in the catalog, including those created by other stores."""
        catalog_tables = catalog.table_names(self.spark, name.rpartition(".")[0])
        pin_pattern = re.compile(re.escape(name.lower()) + "_at_[0-9a-f]{16}")
        return set(filter(pin_pattern.fullmatch, catalog_tables))

    def _refresh(self, changed_tables: Collection[str]) -> None:
        def is_stale(name: str) -> bool:
            other_pins = self._pins(name) - {self._pin(name)}
            return any(pin.startswith(self._pin_prefix(name)) for pin in other_pins)

        affected_names = [
            name
            for name, table in self._published["tables"].items()
            if table in changed_tables
        ]
        self._show([*filter(is_stale, affected_names)])

    def _show(self, names: Collection[str]) -> None:
        """Point catalog tables and their dependent views at the current version.

        Stale pins are dropped last so that an interrupted refresh can be detected.
        """
        datasets = {
            name: self.folders(self._published["tables"][name]) for name in names
        }
        pins = {name: self._pins(name) for name in names}
        for name, dataset in datasets.items():
            if self._pin(name) not in pins[name]:
                dataset.declare(self.spark, catalog.identifier(self._pin(name)))
        for view, entry in self._published["views"].items():
            source_tables = entry["tables"].values()
            required_names = [view, *map(self._pin, source_tables)]
            if datasets.keys() & source_tables and all(
                map(self.spark.catalog.tableExists, required_names)
            ):
                self._define(view)
        for name, dataset in datasets.items():
            catalog.register_table(self.spark, name, dataset)
            for pin in pins[name] - {self._pin(name)}:
                catalog.drop_table(self.spark, pin)

    def _define(self, view: str) -> DataFrame:
        entry = self._published["views"][view]
        pins = {
            key: catalog.identifier(self._pin(name))
            for key, name in entry["tables"].items()
        }
        return catalog.create_view(self.spark, view, entry["query"].format(**pins))


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()[:8]
