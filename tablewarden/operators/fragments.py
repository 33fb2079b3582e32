"""Read and write horizontally or vertically partitioned tables as one logical table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, first_match
from tablewarden.functions.text import matches_like
from tablewarden.operators import mutations, screening
from tablewarden.operators.relational import union_all
from tablewarden.operators.rules import check_guards
from tablewarden.operators.spec import UpdateGuard, TableSpec

FRAGMENT = "fragment"

Parts = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RowFragments:
    """A horizontally partitioned table that routes rows by matching ``column`` to LIKE patterns.

    Key uniqueness is enforced across all fragments on insert, so updates and deletes can run on
    each fragment independently, without a shuffle.
    """

    column: str
    patterns: Mapping[str, str]
    guards: Sequence[UpdateGuard] = ()
    ignore_case: bool = False

    def label(self, default: str | None = None) -> Column:
        """Return the name of the fragment that a row belongs to."""
        conditions = {
            name: matches_like(F.col(self.column), pattern, self.ignore_case)
            for name, pattern in self.patterns.items()
        }
        return first_match(conditions, default)

    def route(self, df: DataFrame) -> DataFrame:
        """Add ``fragment`` and reject rows that match no pattern as ``unrouted``."""
        labelled = df.withColumn(FRAGMENT, self.label())
        return screening.reject_where(labelled, F.isnull(FRAGMENT), "unrouted")

    def screen_inserts(
        self, fragments: Parts, df: DataFrame, spec: TableSpec, order_by: str
    ) -> DataFrame:
        """Route and validate inserts across fragments, deduplicating redeliveries on ``order_by``."""
        validated = screening.reject_invalid(self.route(df), spec)
        existing = self.union(fragments)
        return screening.reject_duplicates(
            validated, spec.keys, order_by, existing, redelivered=True
        )

    def union(self, fragments: Parts) -> DataFrame:
        """Union all fragments. Filtering on ``fragment`` prunes the other fragments' files."""
        return union_all(
            df.withColumn(FRAGMENT, F.lit(name)) for name, df in fragments.items()
        )

    def split(self, df: DataFrame) -> Parts:
        """Split the result of ``union`` back into fragments."""
        return {
            name: df.filter(F.col(FRAGMENT) == name).drop(FRAGMENT)
            for name in self.patterns
        }

    def update(
        self,
        fragments: Parts,
        where: Column,
        assignments: Mapping[str, object],
        spec: TableSpec | None = None,
    ) -> Parts:
        """Update every fragment. The routing column is immutable, so rows never change fragment.

        A ``spec`` violation in any fragment rejects the entire update.
        """
        routing_guard = UpdateGuard(
            "routing", (self.column,), f"{self.column} decides where a row is stored."
        )
        guards = [*self.guards, routing_guard]
        return {
            name: mutations.update(df, where, assignments, guards, spec).rows
            for name, df in fragments.items()
        }

    def delete(self, fragments: Parts, where: Column) -> Parts:
        """Delete matching rows from every fragment."""
        return {
            name: mutations.delete(df, where).rows for name, df in fragments.items()
        }


@dataclass(frozen=True)
class ColumnFragments:
    """A table vertically partitioned into column groups that share a unique ``key``.

    All joins use that key, so fragments that are bucketed on it are never shuffled.
    """

    key: str
    groups: Mapping[str, Sequence[str]]
    guards: Sequence[UpdateGuard] = ()

    @property
    def columns(self) -> list[str]:
        """The columns of the logical table."""
        return [self.key, *[name for group in self.groups.values() for name in group]]

    def split(self, df: DataFrame) -> Parts:
        """Project full rows onto each fragment's columns."""
        return {
            name: df.select(self.key, *group) for name, group in self.groups.items()
        }

    def assemble(self, fragments: Parts, how: str = "inner") -> DataFrame:
        """Join fragments into full rows. By default, keys missing from any fragment are dropped."""
        return reduce(
            lambda left, right: left.join(right, self.key, how), fragments.values()
        )

    def screen_inserts(
        self, fragments: Parts, df: DataFrame, spec: TableSpec, order_by: str
    ) -> DataFrame:
        """Validate new rows before splitting. A key present in any fragment is a duplicate."""
        validated = screening.reject_invalid(df, spec)
        return screening.reject_duplicates(
            validated, spec.keys, order_by, self.assemble(fragments, "full")
        )

    def reconcile(self, fragments: Parts) -> DataFrame:
        """Outer join the fragments and add each key's ``state``: ``whole`` or e.g. ``info_only``."""
        marked = {
            name: df.withColumn(f"_{name}", F.lit(name))
            for name, df in fragments.items()
        }
        marker_columns = [f"_{name}" for name in fragments]
        partial_state = F.concat_ws("_", *marker_columns, F.lit("only"))
        state = if_else(F.concat(*marker_columns).isNotNull(), "whole", partial_state)
        return (
            self.assemble(marked, "full")
            .withColumn("state", state)
            .drop(*marker_columns)
        )

    def update(
        self,
        fragments: Parts,
        where: Column,
        assignments: Mapping[str, object],
        spec: TableSpec | None = None,
    ) -> Parts:
        """Update matching rows and return only the fragments that contain an assigned column."""
        key_guard = UpdateGuard(
            "key", (self.key,), f"{self.key} ties the parts together."
        )
        check_guards([*self.guards, key_guard], assignments)
        transitions = mutations.update(
            self.assemble(fragments), where, assignments, spec=spec
        ).transitions
        after_images = transitions.select(
            F.col("after")[self.key].alias(self.key), "after"
        )
        updated = {}
        for name, group in self.groups.items():
            if values := {
                column: F.col("after")[column]
                for column in group
                if column in assignments
            }:
                joined = fragments[name].join(after_images, self.key, "left")
                updated[name] = mutations.update(
                    joined, F.isnotnull("after"), values
                ).rows
        return {name: df.drop("after") for name, df in updated.items()}

    def delete(self, fragments: Parts, where: Column) -> Parts:
        """Delete matching rows by removing their keys from every fragment."""
        keys = self.assemble(fragments).filter(where).select(self.key)
        return {
            name: df.join(keys, self.key, "left_anti") for name, df in fragments.items()
        }
