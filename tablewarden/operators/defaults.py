"""Apply defaults to the columns that a statement omits. Explicit nulls are preserved."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.conditions import if_else
from tablewarden.functions.dates import today
from tablewarden.operators.spec import ComputedDefault, Field, TableSpec


def default_value(field: Field, as_of: date | None = None) -> Column:
    """Return a column's default value, or null if none is declared."""
    value = (
        today(as_of) if field.default is ComputedDefault.TODAY else F.lit(field.default)
    )
    return value.cast(field.dtype)


def fill_absent(df: DataFrame, spec: TableSpec, as_of: date | None = None) -> DataFrame:
    """Add the declared columns that are missing from ``df``, filled with their defaults."""
    missing = spec.without(*df.columns)
    return df.withColumns(
        {field.name: default_value(field, as_of) for field in missing.fields}
    )


def fill_omitted(
    df: DataFrame,
    spec: TableSpec,
    columns: Iterable[str] | None = None,
    omitted_column: str = "omitted",
    as_of: date | None = None,
) -> DataFrame:
    """Apply defaults to the columns listed in each row's ``omitted_column`` array.

    If ``columns`` is not given, only columns with a declared default are filled.
    """
    if columns is None:
        columns = [field.name for field in spec.fields if field.default is not None]
    return df.withColumns(
        {
            name: if_else(
                F.array_contains(omitted_column, name),
                default_value(spec[name], as_of),
                F.col(name),
            )
            for name in columns
        }
    )
