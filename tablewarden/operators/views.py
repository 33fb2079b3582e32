"""An updatable parent-child join view that propagates writes to its two base tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.operators import mutations, screening
from tablewarden.operators.defaults import default_value, fill_absent
from tablewarden.operators.keys import KeyAssignment, assign_keys, assign_sequence_keys
from tablewarden.operators.mutations import WriteResult
from tablewarden.operators.relational import lookup, semi_join, union_all
from tablewarden.operators.rules import check_guards
from tablewarden.operators.spec import UpdateGuard, TableSpec
from tablewarden.plans.skew import prefilter_by_keys
from tablewarden.plans.staging import stage

_VISIBLE = "_shown"


@dataclass(frozen=True)
class ViewInsertResult:
    """The rows to append to each base table, and the last key issued for each.

    The batch is split into ``accepted`` rows, each with its key and parent, and ``rejected`` rows.
    """

    parents: DataFrame
    children: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    last_keys: Mapping[str, int]

    @property
    def verdicts(self) -> DataFrame:
        """All accepted and rejected rows in the batch."""
        return union_all([self.accepted, self.rejected])


@dataclass(frozen=True)
class JoinedView:
    """A view of child rows joined to their parent's unique ``label``. Orphans are excluded.

    The child's foreign key column has the same name as the parent's primary key.
    """

    parent: TableSpec
    child: TableSpec
    label: str
    guards: Sequence[UpdateGuard] = ()

    def read(
        self, parents: DataFrame, children: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Return the view's rows. Pass ``how="left"`` to include orphans with a null label."""
        return lookup(
            children, parents.select(self.parent.key, self.label), self.parent.key, how
        )

    def update(
        self,
        parents: DataFrame,
        children: DataFrame,
        condition: Column,
        assignments: Mapping[str, object],
        like: DataFrame | None = None,
    ) -> WriteResult:
        """Update visible child rows matching ``condition``, which may use any view column.

        Pass ``like`` to detect hot parent keys from a cheaper source of the child rows.
        """
        check_guards(self.guards, assignments)
        mutations.require_columns(children, assignments)
        flagged = self._marked(parents, children, like)
        return mutations.update(
            flagged, F.col(_VISIBLE) & condition, assignments
        ).select(children.columns)

    def update_from(
        self,
        parents: DataFrame,
        children: DataFrame,
        source: DataFrame,
        columns: Sequence[str],
        order: str | None = None,
    ) -> WriteResult:
        """Update visible child rows from ``source`` rows with a matching child key."""
        key = self.child.key
        matched = semi_join(children.select(key, self.parent.key), source, key)
        visible = semi_join(matched, parents, self.parent.key, unique=True)
        updates = stage(semi_join(source, visible, key, unique=True))
        return mutations.update_from(
            children, updates, key, columns, order, self.guards
        )

    def delete(
        self, parents: DataFrame, children: DataFrame, condition: Column | None = None
    ) -> WriteResult:
        """Delete visible child rows matching ``condition``. Parent rows are not deleted."""
        should_delete = (
            F.col(_VISIBLE) if condition is None else F.col(_VISIBLE) & condition
        )
        return mutations.delete(self._marked(parents, children), should_delete).select(
            children.columns
        )

    def create_parents(
        self,
        parents: DataFrame,
        df: DataFrame,
        order: str,
        previous_key: int,
        as_of: date | None = None,
    ) -> KeyAssignment:
        """Return one parent per new label in ``df``, assigning keys in order of first occurrence."""
        labels = df.groupBy(self.label).agg(F.min(order).alias(order))
        new_labels = labels.join(
            prefilter_by_keys(parents, df, [self.label]), self.label, "left_anti"
        )
        keyed, last_key = assign_keys(new_labels, self.parent.key, order, previous_key)
        return KeyAssignment(
            self.parent.conform(fill_absent(keyed, self.parent, as_of)), last_key
        )

    def insert(
        self,
        parents: DataFrame,
        df: DataFrame,
        order: str,
        last_keys: Mapping[str, int],
        as_of: date | None = None,
        bounded: bool = False,
        narrow: bool = False,
    ) -> ViewInsertResult:
        """Split screened, denormalized rows into new parent and child rows.

        Rejected rows bypass all joins, keep null keys and are not inserted. ``last_keys`` holds
        the last key issued for each table. ``df`` is read several times, so stage it if it is
        expensive to compute. Set ``bounded`` to skip hot-key detection when a quota limits the
        rows per label. Set ``narrow`` if the accepted rows need only ``order`` and the child's
        columns, to avoid shuffling and staging the other columns.
        """
        parent = self.parent
        child = self.child
        df = df.drop(self.parent.key)
        accepted = screening.accepted(df)
        batch_parents = self._owners(
            parents, accepted, order, parent.without(*df.columns), as_of
        )
        batch_parents, last_parent_key = assign_sequence_keys(
            batch_parents, parent.key, "_since", F.col("_new"), last_keys[parent.name]
        )
        lookup_df = batch_parents.drop("_since", "_new")
        label = self.label
        joined = (
            accepted.join(lookup_df, label, "left")
            if bounded
            else lookup(accepted, lookup_df, label)
        )
        if narrow:
            joined = joined.select(
                [n for n in joined.columns if n in (order, *child.names)]
            )
        keyed, last_child_key = assign_keys(
            joined, child.key, order, last_keys[child.name]
        )
        return ViewInsertResult(
            parent.conform(fill_absent(batch_parents.filter("_new"), parent, as_of)),
            child.conform(fill_absent(keyed, child, as_of)),
            keyed,
            screening.rejected(df),
            {parent.name: last_parent_key, child.name: last_child_key},
        )

    def _owners(
        self,
        parents: DataFrame,
        df: DataFrame,
        order: str,
        spec: TableSpec,
        as_of: date | None,
    ) -> DataFrame:
        """Return each label with the parent columns in ``spec``, or defaults if it is ``_new``."""
        labels = df.groupBy(self.label).agg(F.min(order).alias("_since"))
        existing = prefilter_by_keys(
            parents.select(self.label, *spec.names), df, [self.label]
        )

        is_new = F.isnull(self.parent.key)
        defaults = {
            field.name: if_else(is_new, default_value(field, as_of), F.col(field.name))
            for field in spec.fields
        }
        return labels.join(existing, self.label, "left").withColumns(
            {**defaults, "_new": is_new}
        )

    def _marked(
        self, parents: DataFrame, children: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        lookup_df = parents.select(
            self.parent.key, self.label, F.lit(True).alias(_VISIBLE)
        )
        return lookup(children, lookup_df, self.parent.key, like=like)
