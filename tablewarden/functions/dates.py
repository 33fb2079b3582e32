"""Date expressions for results that are reproducible across time zones and run dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def today(as_of: date | None = None) -> Column:
    """Return the current date, or ``as_of`` to make a run reproducible."""
    return F.current_date() if as_of is None else F.lit(as_of)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )
