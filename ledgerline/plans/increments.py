"""Cutting an input into daily increments of record time.

Increment ``i`` holds the rows of UTC day ``days[i]``; rows before the first
day join the first increment and rows after the last day join the last, so
the increments always cover the whole input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default first day and number of daily increments of the stored topics.
FIRST_DAY = "2024-03-04"
DAYS = 7


def day_increments(first_day: str, days: int) -> list[dt.date]:
    start = dt.date.fromisoformat(first_day)
    return [start + dt.timedelta(days=i) for i in range(days)]


def increment_filter(col: str, days: list[dt.date], i: int) -> Column:
    """Rows of increment ``i`` by the UTC calendar day of ``col``."""
    day = F.to_date(F.col(col))
    cond = F.lit(True)
    if i > 0:
        cond = cond & (day >= F.lit(days[i]))
    if i < len(days) - 1:
        cond = cond & (day <= F.lit(days[i]))
    return cond
