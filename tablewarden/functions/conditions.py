"""Conditional expressions with explicit SQL null semantics (three-valued logic)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, as WHERE and IF do."""
    return F.coalesce(condition, F.lit(False))


def if_else(condition: Column, then: object, otherwise: object) -> Column:
    """Return ``then`` if the condition is true, or ``otherwise`` if it is false or null."""
    return F.when(condition, then).otherwise(otherwise)


def first_match(
    conditions: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the label of the first true condition."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def in_list(value: Column, allowed: Iterable[object]) -> Column:
    """Check membership in a list of literals. A null value returns null."""
    return value.isin(*allowed)


def remainder_is(value: Column, divisor: int, remainder: int = 0) -> Column:
    """Check whether ``value % divisor``, which has the sign of ``value``, equals ``remainder``."""
    return value % divisor == remainder


def contains_any(names: Column | str, candidates: Iterable[str]) -> Column:
    """Check whether an array of names contains any of ``candidates``. Never returns null."""
    return is_true(F.arrays_overlap(names, F.lit(list(candidates))))
