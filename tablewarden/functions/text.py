"""String predicates and message formatting. Comparisons are exact unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_upper(text: Column) -> Column:
    """Check whether ``text`` equals its Unicode uppercase form."""
    return F.upper(text) == text


def folded(text: Column) -> Column:
    """Normalize text to emulate a collation that ignores case and trailing spaces."""
    locale_independent = F.collate(F.rtrim(text), "UNICODE")
    return F.lower(locale_independent).cast("string")


def matches_like(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """Match a LIKE pattern; ``ignore_case`` also ignores trailing spaces, as ``folded`` does."""
    return folded(text).like(pattern.lower()) if ignore_case else text.like(pattern)


def as_text(value: Column) -> Column:
    """Cast a value to string. Integers are formatted as plain decimal digits."""
    return value.cast("string")


def message(*parts: Column | str) -> Column:
    """Concatenate string literals and column values. Returns null if any value is null."""
    return F.concat(
        *[F.lit(part) if isinstance(part, str) else as_text(part) for part in parts]
    )
