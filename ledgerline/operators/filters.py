"""Filtering rows on values that are costly to compute.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting the expressions.  For a JSON parse that means parsing
every record once for the filter and again for the projection.
:func:`keep` evaluates the projection once: the rows pass through a
generator (``inline`` of a one-element array) whose output attributes a
filter cannot be pushed beneath, and the predicate runs inside it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep(df: DataFrame, predicate: Callable[[Column], Column], carry: list[str] = ()) -> DataFrame:
    """Rows of ``df`` for which ``predicate(row)`` holds, computing each column once.

    ``predicate`` receives the other columns as a struct, e.g.
    ``lambda r: r["user_id"].isNotNull()``.  Columns named in ``carry`` pass
    beside the generator: later filters on them (record time, partition)
    still reach the scan.
    """
    inner = [c for c in df.columns if c not in carry]
    row = F.struct(*[F.col(c) for c in inner])
    kept = df.select(*carry, F.inline(F.filter(F.array(row), predicate)))
    return kept.select(*df.columns)
