"""Folding changelogs into tables.

A table is the last record per key of its changelog.  "Last" is decided by
an explicit ordering (log position or record time), never by arrival in a
Spark partition.  All folds are aggregations: each map task keeps only the
winner per key before the shuffle, so a key with a huge number of changes
costs one row per task, not one task for all its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def latest_row(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """The whole row of the last record per key (NULL fields included)."""
    winner = F.max_by(F.struct(*[F.col(c) for c in values]), _order(order)).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])


def latest_values(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Per key and column, the value of the last record where it is not NULL."""
    ordering = _order(order)
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in values]
    return df.groupBy(*keys).agg(*aggs)


def latest_values_with_order(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Like :func:`latest_values`, also keeping each value's ordering.

    Storing the ordering beside the value lets a later increment be folded
    into the stored table: a new value wins only if its ordering is greater.
    Columns come out as ``<col>`` and ``<col>__ord``.
    """
    ordering = _order(order)
    aggs = []
    for c in values:
        ords = F.when(F.col(c).isNotNull(), ordering)
        aggs.append(F.max_by(F.col(c), ords).alias(c))
        aggs.append(F.max(ords).alias(f"{c}__ord"))
    return df.groupBy(*keys).agg(*aggs)


def fold_latest_values(state: DataFrame, increment: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Fold a stored ``latest_values_with_order`` table and a new one together."""
    both = state.unionByName(increment)
    aggs = []
    for c in values:
        aggs.append(F.max_by(F.col(c), F.col(f"{c}__ord")).alias(c))
        aggs.append(F.max(f"{c}__ord").alias(f"{c}__ord"))
    return both.groupBy(*keys).agg(*aggs)


def snapshot(changes: DataFrame, key: str, order: list[str], values: list[str], deleted: str = "deleted") -> DataFrame:
    """Live rows of a changelog: the last record per key, unless a delete."""
    table = latest_row(changes.where(F.col(key).isNotNull()), [key], order, values + [deleted])
    return table.where(~F.col(deleted)).drop(deleted)


def state_with_tombstones(changes: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The last record per key with its ordering, deletes kept as tombstones.

    A stored table keeps tombstones and winning positions so that merging a
    record that lost to a delete, or replaying a merge, changes nothing.
    """
    cols = values + ["deleted"] + order
    return latest_row(changes.where(F.col(key).isNotNull()), [key], order, cols)


def merge_state(state: DataFrame, changes: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Upsert a batch of changes into a stored state (idempotent)."""
    cols = [key] + values + ["deleted"] + order
    both = state.select(*cols).unionByName(changes.where(F.col(key).isNotNull()).select(*cols))
    return latest_row(both, [key], order, values + ["deleted"] + order)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
