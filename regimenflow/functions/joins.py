"""Join helpers: time bins that turn range joins into equi-joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_bin(day: Column, width: int) -> Column:
    """Bin number of a date: days since 1970-01-01 divided by ``width``."""
    return F.floor(F.unix_date(day) / F.lit(width)).cast("long")


def bins_covering(start: Column, end_exclusive: Column, width: int) -> Column:
    """Array of bin numbers touched by the half-open range [start, end)."""
    last = F.date_sub(end_exclusive, 1)
    return F.sequence(day_bin(start, width), day_bin(last, width))
