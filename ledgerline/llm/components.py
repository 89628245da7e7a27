"""Connected components of a graph whose edges are rows.

A graph of few edges is solved in one task.  In a larger one, edges are rewired towards the smallest id of their neighbourhood until every
component is a star around its smallest id.  Each round costs a few
aggregates and joins over the edges; the minimum of a node with very many
neighbours is aggregated before the shuffle, so no task gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir, ship_package

#: 16 bytes each: a task holds this many edges easily.
ONE_TASK_EDGES = 500_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back: a lineage cut that outlives executors."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_reachable(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the edges ``i``-``j`` connect it with."""
    label = np.arange(n)
    while True:
        least, new = np.minimum(label[i], label[j]), label.copy()
        for ends in (i, j, label[i], label[j]):
            np.minimum.at(new, ends, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = [batch.to_numpy(np.int64) for batch in batches]
    if edges:
        ids, at = np.unique(np.concatenate(edges), return_inverse=True)
        at = at.reshape(-1, 2)
        yield pd.DataFrame({"id": ids, "component_id": ids[smallest_reachable(at[:, 0], at[:, 1], len(ids))]})


def components(edges: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """``(id, component_id)`` of every node of ``edges(a, b)``; the smallest id names a component.

    Self-loops, repeated edges and both directions of an edge are allowed.
    """
    stars = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    if stars.count() <= one_task_edges:
        ship_package(edges.sparkSession)
        return stars.repartition(1).mapInPandas(_solve, "id long, component_id long")
    before = None
    while True:
        # Neighbours above a node move to the smallest of its neighbourhood ...
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # ... then those below it do, and the node itself.
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a")
        small = small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(lowest.withColumnRenamed("m", "b"))
        stars = stored(small.distinct(), "edges")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
