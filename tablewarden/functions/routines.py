"""Scalar and table functions written in SQL, which Spark inlines into the calling query."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Routine:
    """A SQL function; ``returns`` is a type, or ``TABLE`` for a table function."""

    name: str
    parameters: str
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        """Create or replace the function in this session. The views it reads must exist."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {self.name}({self.parameters}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )
