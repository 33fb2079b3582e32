"""Specs for constraints that Parquet can't enforce: defaults, checks, keys and protected columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum

from pyspark.sql import Column, DataFrame


class ComputedDefault(Enum):
    """Default values that are computed at run time."""

    TODAY = "today"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``max_length`` counts code points; ``bounds`` are inclusive."""

    name: str
    dtype: str
    required: bool = False
    default: object = None
    max_length: int | None = None
    bounds: tuple[int, int] | None = None
    checks: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and unique keys. The first key is the primary key."""

    name: str
    fields: tuple[Field, ...]
    keys: tuple[tuple[str, ...], ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    @property
    def names(self) -> list[str]:
        """The column names in order."""
        return [column.name for column in self.fields]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{column.name}` {column.dtype}" for column in self.fields)

    @property
    def key(self) -> str:
        """The primary key column. Raises ``ValueError`` if the key is missing or composite."""
        if not self.keys or len(self.keys[0]) != 1:
            raise ValueError(f"{self.name} has no single-column primary key.")
        return self.keys[0][0]

    def only(self, *names: str) -> TableSpec:
        """Return a spec with only the given columns and the keys they fully cover."""
        keys = tuple(key for key in self.keys if set(key) <= set(names))
        return replace(self, fields=tuple(self[name] for name in names), keys=keys)

    def without(self, *names: str) -> TableSpec:
        """Return a spec without the given columns."""
        return self.only(*[name for name in self.names if name not in names])

    def alter(self, name: str, **changes: object) -> TableSpec:
        """Return a spec with ``changes`` applied to one column."""
        altered = replace(self[name], **changes)
        return replace(
            self, fields=tuple(altered if f.name == name else f for f in self.fields)
        )

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast ``df`` to the schema, fill missing columns with null and append ``extra_columns``."""
        quoted_names = {name: f"`{name}`" for name in df.columns}
        cast_exprs = [
            f"CAST({quoted_names.get(column.name, 'NULL')} AS {column.dtype}) AS `{column.name}`"
            for column in self.fields
        ]
        return df.selectExpr(
            *cast_exprs, *[quoted_names[name] for name in extra_columns]
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child.column`` to the unique ``parent.parent_column``.

    ``required`` makes the child column non-nullable, ``default`` is the parent key used by the
    ``SET DEFAULT`` action, and ``mandatory`` requires every parent to have at least one child.
    """

    child: str
    column: str
    parent: str
    parent_column: str
    required: bool = False
    default: object = None
    mandatory: bool = False

    def parent_keys(self, parents: DataFrame) -> DataFrame:
        """Return the keys of ``parents``, aliased to the child's column name."""
        return parents.selectExpr(f"`{self.parent_column}` AS `{self.column}`")


@dataclass(frozen=True)
class UpdateGuard:
    """Columns that updates must not assign, with the rejection reason and error message."""

    reason: str
    columns: tuple[str, ...]
    message: str
