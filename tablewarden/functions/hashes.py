"""Hash expressions for comparing rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(seed: int, columns: Iterable[str]) -> Column:
    """Return a null-aware 64-bit row hash. Spark's own hash skips nulls, losing their positions."""
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return F.expr(f"xxhash64({int(seed)}, {hash_args})")
