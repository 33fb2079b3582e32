"""Run context for write jobs: inputs, table store and commit tracking."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import screening
from tablewarden.operators.keys import get_max_key
from tablewarden.operators.mutations import WriteResult
from tablewarden.operators.relational import union_all
from tablewarden.operators.rules import RejectionLog
from tablewarden.operators.spec import TableSpec
from tablewarden.plans.staging import run_concurrently, new_staging_path, stage
from tablewarden.smarthome.inputs import (
    SCHEMAS,
    input_path,
    read_input,
    require_declared_columns,
)
from tablewarden.smarthome.model import TABLES
from tablewarden.smarthome.view_upkeep import with_view_updates
from tablewarden.sources import catalog, files
from tablewarden.sources.datasets import Dataset, schema_to_ddl
from tablewarden.sources.feeds import content_digest
from tablewarden.sources.literals import create_empty_df
from tablewarden.sources.published import PublishedStore
from tablewarden.sources.store import Append, Store, TableWrite


def key_counter_name(table: str) -> str:
    """Return the name of the counter that holds the last key issued for a table."""
    return f"last_key/{table}"


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:12]


class Run:
    """A single run of a job on one batch of its ``feeds`` with the given ``settings``.

    The store in ``out_dir`` holds the tables that jobs maintain, and defaults to a new directory
    under ``spark.checkpoint.dir``. Model tables missing from the store are registered from
    ``data_dir``. Their files are referenced rather than copied, so they must not change.

    A batch is identified by its file fingerprints and a content hash of its rows, so it is applied
    only once, even if it is redelivered under a different path.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        job: str,
        *feeds: str,
        **settings: object,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.job = job
        self.store = PublishedStore(spark, str(out_dir or new_staging_path(spark, job)))
        self.refusals = RejectionLog()
        fingerprints = [
            files.fingerprint(spark, input_path(data_dir, feed)) for feed in feeds
        ]
        self._step = f"{job}/{_digest(fingerprints, sorted(settings.items()))}"
        self._receipt: dict[str, TableWrite] = {}
        if feeds and self.pending:
            self._recognise(self.inputs(*feeds), _digest(sorted(settings.items())))
        self._greatest_keys: dict[str, int | None] = {}
        if missing_tables := self._tables_to_adopt():
            versions = {
                f"adopted/{name}": self.store.version + 1 for name in missing_tables
            }
            self.store.commit(missing_tables, versions)

    def _recognise(self, feeds: Mapping[str, DataFrame], settings: str) -> None:
        """Reuse the step id of a run with the same content hash, or prepare a new batch record."""
        log_table = f"deliveries/{self.job}/{settings}"
        digest_df = content_digest(*feeds.values())
        if log_table in self.store:
            digest_df = stage(digest_df)
            if previous_run := self.table(log_table).join(digest_df, "content").first():
                self._step = previous_run.step
                return
        self._receipt = {
            log_table: Append(digest_df.withColumn("step", F.lit(self._step)))
        }

    def _tables_to_adopt(self) -> dict[str, Dataset]:
        input_dir = files.qualify_path(self.spark, str(self.data_dir))
        return {
            name: Dataset([input_path(input_dir, name)], spec.schema)
            for name, spec in TABLES.items()
            if name not in self.store
            and files.exists(self.spark, input_path(input_dir, name))
        }

    @property
    def pending(self) -> bool:
        """Whether this run has yet to commit. Once committed, it must not modify the store."""
        return self.store.counter(f"done/{self._step}") is None

    @property
    def namespace(self) -> str:
        """The default prefix for this store's databases in the catalog."""
        return f"smarthome_{_digest(self.store.root)}"

    @property
    def report_table(self) -> str:
        """The name of this run's report table in the store."""
        return f"report/{self._step}"

    def inputs(self, *feeds: str) -> dict[str, DataFrame]:
        """Read input feeds, keyed by name, and raise if one is missing a declared column."""
        for feed in feeds:
            require_declared_columns(self.spark, self.data_dir, feed)
        return {feed: self.input(feed) for feed in feeds}

    def input(self, name: str) -> DataFrame:
        """Read a feed or table from the input directory."""
        return read_input(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Read the current state of a stored table."""
        return self.store.read(name)

    def source(self, name: str) -> DataFrame:
        """Read a source model table from the store, falling back to the input directory."""
        return self.table(name) if name in self.store else self.input(name)

    def model_tables(self) -> dict[str, DataFrame]:
        """Read all model tables that exist in the store."""
        return {name: self.table(name) for name in TABLES if name in self.store}

    def widen(self, name: str, feed: str) -> None:
        """Widen a table's types to fit a feed's unvalidated numbers, without rewriting files."""
        stored = self.table(name)
        widened = union_all(
            [stored, create_empty_df(self.spark, SCHEMAS[feed])]
        ).select(stored.columns)
        if widened.dtypes != stored.dtypes:
            self.store.commit(
                {name: replace(self.store.folders(name), schema=schema_to_ddl(widened))}
            )

    def store_before(self) -> Store:
        """Open the store as of the version before this run's commit."""
        commit_version = (
            self.store.counter(f"done/{self._step}") or self.store.version + 1
        )
        return Store(self.spark, self.store.root, commit_version - 1)

    def table_before(self, name: str) -> DataFrame:
        """Read a stored table as of the version before this run's commit."""
        return self.store_before().read(name)

    def table_after(self, name: str) -> DataFrame:
        """Read a stored table as of this run's commit."""
        commit_version = self.store.counter(f"done/{self._step}")
        return Store(self.spark, self.store.root, commit_version).read(name)

    def last_key(self, spec: TableSpec, *referencing_dfs: DataFrame) -> int:
        """Return the high-water mark for new keys, so that deleted keys are never reused.

        It also covers the foreign keys in ``referencing_dfs``, so that new rows cannot match
        orphaned references. The table is scanned once per run; its counter tracks later keys.
        """
        name, key = spec.name, spec.key
        counter = self.store.counter(key_counter_name(name))
        if name not in self._greatest_keys:
            keys = self.table(name).select(key)
            initial_version = self.store.counter(f"adopted/{name}") or 1
            initial_store = Store(self.spark, self.store.root, initial_version)
            if (
                counter is None
                and self.store.version > initial_version
                and name in initial_store
            ):
                keys = keys.union(initial_store.read(name).select(key))
            self._greatest_keys[name] = get_max_key(keys, key)
        max_keys = [counter, self._greatest_keys[name]]
        if referencing_dfs:
            max_keys.append(
                get_max_key(union_all(df.select(key) for df in referencing_dfs), key)
            )
        return max((max_key for max_key in max_keys if max_key is not None), default=0)

    def last_keys(self, *specs: TableSpec) -> dict[str, int]:
        """Return ``last_key`` for each table, keyed by table name."""
        max_keys = run_concurrently(self.spark, self.last_key, specs)
        return {spec.name: key for spec, key in zip(specs, max_keys)}

    def report(self) -> DataFrame:
        """Read the report that this run committed, in this attempt or before a restart."""
        return self.table(self.report_table)

    def commit(
        self,
        tables: Mapping[str, TableWrite | WriteResult],
        last_keys: Mapping[str, int] | None = None,
        counters: Mapping[str, int] | None = None,
        screened: DataFrame | None = None,
        report: DataFrame | Dataset | None = None,
        as_patches: bool = False,
    ) -> None:
        """Atomically commit the run's tables and counters, and mark the run as done.

        Rejected rows in ``screened`` are appended to ``rejects/<job>``, and statements logged in
        ``refusals`` to ``refusals/<job>``. Materialized views are updated with their base tables;
        see ``with_view_updates``, which also documents ``as_patches``.
        """
        tables = with_view_updates(self.store, tables, as_patches) | self._receipt
        if report is not None:
            tables[self.report_table] = report
        if screened is not None:
            tables[f"rejects/{self.job}"] = Append(screening.rejected(screened))
        if self.refusals:
            tables[f"refusals/{self.job}"] = Append(self.refusals.rows(self.spark))
        counters = {**(counters or {}), f"done/{self._step}": self.store.version + 1}
        counters.update(
            {key_counter_name(name): key for name, key in (last_keys or {}).items()}
        )
        self.store.commit(tables, counters)

    def create_database(self, name: str) -> str:
        """Create a catalog database under the output directory if it does not exist."""
        catalog.create_database(self.spark, name, f"{self.store.root}/databases/{name}")
        return name

    def publish(self, table: str, database: str, name: str | None = None) -> str:
        """Register a table in the catalog, synced on each commit, and return its qualified name."""
        qualified_name = f"{self.create_database(database)}.{name or table}"
        self.store.publish_table(qualified_name, table)
        return qualified_name
