"""Insert, update and delete operations that take a table and return its new state."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else, is_true
from tablewarden.operators.constraints import (
    enforce,
    find_duplicate_keys,
    find_rule_violations,
    find_table_violations,
)
from tablewarden.operators.defaults import fill_absent
from tablewarden.operators.relational import (
    Keys,
    as_list,
    get_latest_records,
    lookup,
    union_all,
    with_match_flag,
)
from tablewarden.operators.rules import check_guards
from tablewarden.operators.spec import UpdateGuard, TableSpec
from tablewarden.plans.staging import LoopState, stage

CHANGE_TYPE = "change_type"

_MATCHED = "_hit"
_NULL_ROW_SQL = "IF(false, struct(*), NULL)"


@dataclass(frozen=True)
class WriteResult:
    """A table's ``rows`` after a statement, with before and after images of the affected rows.

    ``transitions`` has the structs ``before`` and ``after``, null where the row does not exist.
    Both DataFrames are lazy, so images are only computed when read.
    """

    rows: DataFrame
    transitions: DataFrame

    @property
    def inserted(self) -> DataFrame:
        """The inserted rows."""
        return self._image("after", "before IS NULL AND after IS NOT NULL")

    @property
    def deleted(self) -> DataFrame:
        """The before images of the deleted rows."""
        return self._image("before", "before IS NOT NULL AND after IS NULL")

    def changes(self) -> DataFrame:
        """Return all row images as a change table.

        ``change_type`` is insert, delete, update_before or update_after.
        """
        images_sql = f"""inline(array(
            struct(IF(after IS NULL, 'delete', 'update_before') AS {CHANGE_TYPE}, before AS image),
            struct(IF(before IS NULL, 'insert', 'update_after') AS {CHANGE_TYPE}, after AS image)
        ))"""
        images = self.transitions.selectExpr(images_sql).filter("image IS NOT NULL")
        return images.select(
            *[f"image.`{name}`" for name in self.rows.columns], CHANGE_TYPE
        )

    def select(self, columns: Sequence[str]) -> WriteResult:
        """Project the table and its row images onto the given columns."""
        return WriteResult(self.rows.select(*columns), self.transitions)

    def staged(self) -> WriteResult:
        """Return this result with its transitions materialized for reuse."""
        return WriteResult(self.rows, stage(self.transitions))

    def _image(self, side: str, condition: str) -> DataFrame:
        columns = [f"{side}.`{name}`" for name in self.rows.columns]
        return self.transitions.filter(condition).select(columns)


def insert(
    table: DataFrame, batch: DataFrame, spec: TableSpec, as_of: date | None = None
) -> WriteResult:
    """Append a batch by column name, filling in defaults. Any invalid row fails the whole batch.

    Only the batch is validated, so existing constraint violations don't block the insert.
    """
    with_defaults = fill_absent(batch, spec, as_of)
    enforce(
        find_table_violations(with_defaults, spec),
        "constraint",
        f"Rows break the rules of {spec.name}.",
    )
    new_rows = spec.conform(with_defaults)
    for key in spec.keys:
        conflicts = new_rows.select(*key).intersect(table.select(*key))
        enforce(
            conflicts,
            "duplicate",
            f"{spec.name} holds these values of {', '.join(key)} already.",
        )
    transitions = new_rows.selectExpr(
        f"{_NULL_ROW_SQL} AS before", "struct(*) AS after"
    )
    return WriteResult(table.unionByName(new_rows), transitions)


def require_columns(table: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if an assigned column is missing from the table."""
    if unknown := sorted(set(columns) - set(table.columns)):
        raise ValueError(f"Can't assign unknown columns: {', '.join(unknown)}.")


def update(
    table: DataFrame,
    condition: Column,
    assignments: Mapping[str, object],
    guards: Sequence[UpdateGuard] = (),
    spec: TableSpec | None = None,
) -> WriteResult:
    """Update the rows matching ``condition``. Expressions are evaluated against the original row.

    With a ``spec``, the statement fails if any assigned value violates its column's constraints.
    """
    check_guards(guards, assignments)
    require_columns(table, assignments)
    if spec is not None:
        updated_rows = table.filter(condition).withColumns(
            {n: F.lit(v) for n, v in assignments.items()}
        )
        violations = find_rule_violations(
            updated_rows, spec.only(*assignments), table.columns
        )
        enforce(
            violations,
            "constraint",
            f"New values break the rules of {', '.join(assignments)}.",
        )
    dtypes = dict(table.dtypes)
    values = {
        name: F.lit(value).cast(dtypes[name]) for name, value in assignments.items()
    }
    rows = table.withColumns(
        {name: if_else(condition, values[name], F.col(name)) for name in values}
    )
    after = F.struct(
        [values[name].alias(name) if name in values else name for name in dtypes]
    )
    transitions = table.filter(condition).select(
        F.struct("*").alias("before"), after.alias("after")
    )
    return WriteResult(rows, transitions)


def update_from(
    table: DataFrame,
    source: DataFrame,
    on: Keys,
    columns: Sequence[str],
    order_col: str | None = None,
    guards: Sequence[UpdateGuard] = (),
) -> WriteResult:
    """Update ``columns`` from the source row with the same join key, including null values.

    If several source rows share a key, the latest by ``order_col`` is used. Without ``order_col``,
    conflicting source rows fail the statement.
    """
    check_guards(guards, columns)
    join_keys = as_list(on)
    updates = source.dropna(subset=join_keys)
    if order_col is None:
        updates = updates.select(*join_keys, *columns).distinct()
        enforce(
            find_duplicate_keys(updates, join_keys),
            "ambiguous_source",
            "Source rows for a key disagree.",
        )
    else:
        updates = get_latest_records(
            updates.select(*join_keys, *columns, order_col), join_keys, order_col
        )
    joined = lookup(
        table, updates.select(*join_keys, F.struct(*columns).alias(_MATCHED)), join_keys
    )
    values = {name: F.col(_MATCHED)[name] for name in columns}
    return update(joined, F.isnotnull(_MATCHED), values).select(table.columns)


def delete(table: DataFrame, condition: Column | None = None) -> WriteResult:
    """Delete the rows matching ``condition`` (default: all). Rows where it is null are kept."""
    predicate = F.lit(True) if condition is None else condition
    transitions = table.filter(predicate).selectExpr(
        "struct(*) AS before", f"{_NULL_ROW_SQL} AS after"
    )
    return WriteResult(table.filter(~is_true(predicate)), transitions)


def delete_matching(table: DataFrame, targets: DataFrame, on: Keys) -> WriteResult:
    """Delete the rows whose key appears in ``targets``, which may contain duplicates."""
    return delete(
        with_match_flag(table, targets, on, _MATCHED), F.col(_MATCHED)
    ).select(table.columns)


@dataclass(frozen=True)
class Statement:
    """An update or delete with its condition and assignments given as Spark SQL expressions."""

    op: str
    where: str = "true"
    assign: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if self.op != ("update" if self.assign else "delete"):
            raise ValueError(
                "A statement is an update that assigns columns, or a delete."
            )

    def __str__(self) -> str:
        set_clause = ", ".join(
            f"{name} = {value}" for name, value in (self.assign or {}).items()
        )
        return " ".join(filter(None, [self.op, set_clause, "where", self.where]))

    @classmethod
    def parse(cls, text: str) -> Statement:
        """Parse a statement from a JSON object keyed by field name."""
        return cls(**json.loads(text))

    @property
    def condition(self) -> Column:
        """The predicate that selects the target rows."""
        return F.expr(self.where)

    @property
    def assignments(self) -> dict[str, Column]:
        """The new values by column."""
        return {name: F.expr(value) for name, value in (self.assign or {}).items()}

    def apply(
        self, table: DataFrame, guards: Sequence[UpdateGuard], spec: TableSpec
    ) -> WriteResult:
        """Apply the statement to a single table, raising if validation fails."""
        if self.op == "delete":
            return delete(table, self.condition)
        return update(table, self.condition, self.assignments, guards, spec)


class WriteSequence:
    """Consecutive writes to a table with a unique ``key``, which the writes must not change.

    Only the net transitions are stored, so the table is never copied between statements and the
    query plan does not grow with each one.
    """

    def __init__(self, table: DataFrame, key: str):
        self._table = table
        self._key = key
        self._state = LoopState()
        self.write = delete(table, F.lit(False))

    @property
    def rows(self) -> DataFrame:
        """The table after all writes so far."""
        return self.write.rows

    def add(self, write: WriteResult) -> None:
        """Merge in a write that was computed against the current ``rows``."""
        key = F.coalesce(F.col("before")[self._key], F.col("after")[self._key]).alias(
            self._key
        )
        transitions = union_all(
            result.transitions.select("*", key, F.lit(index).alias("turn"))
            for index, result in enumerate([self.write, write])
        )
        first_image = F.min_by("before", "turn")
        last_image = F.max_by("after", "turn")
        net_changes = transitions.groupBy(self._key).agg(
            first_image.alias("before"), last_image.alias("after")
        )
        net_changes = self._state.advance(net_changes)
        unchanged = self._table.join(net_changes, self._key, "left_anti").select(
            self._table.columns
        )
        rows = union_all(
            [unchanged, net_changes.filter("after IS NOT NULL").select("after.*")]
        )
        self.write = WriteResult(rows, net_changes.drop(self._key))
