"""Near-duplicate vectors by tiled comparison in PCA order.

Unit vectors are rotated so that the dimensions of largest variance come
first.  Two vectors above the cosine threshold lie close in every coordinate,
so only vectors in neighbouring cells of the two leading coordinates can be
linked.  A cell's vectors are stored in tiles of bounded size, and pairs of
tiles are compared: products accumulate over the leading dimensions, the rest
is bounded by the norms of the remaining coordinates, and a pair is dropped as
soon as it cannot reach the threshold.  Pairs that remain are confirmed on the
original vectors in double precision.

A comparison returns link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components, smallest_reachable, stored
from ledgerline.session import ship_package

THRESHOLD = 0.98
TILE = 512
STEP = 8


def linked_pairs(a: np.ndarray, b: np.ndarray, rotation: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row indexes of the pairs whose cosine reaches the threshold."""
    ua, ub = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    ra, rb = ua @ rotation, ub @ rotation
    rest = lambda r, d: np.sqrt(np.maximum(0, 1 - (r[:, :d] ** 2).sum(1)))
    d = min(STEP, ra.shape[1])
    product = ra[:, :d] @ rb[:, :d].T
    i, j = np.nonzero(product + np.outer(rest(ra, d), rest(rb, d)) >= threshold - 1e-9)
    product = product[i, j]
    while d < ra.shape[1] and len(i):
        product += np.einsum("ij,ij->i", ra[i, d : d + STEP], rb[j, d : d + STEP])
        d += STEP
        alive = product + rest(ra, d)[i] * rest(rb, d)[j] >= threshold - 1e-9
        i, j, product = i[alive], j[alive], product[alive]
    sure = np.einsum("ij,ij->i", ua[i], ub[j]) >= threshold
    return i[sure], j[sure]


def _compare(rotation: np.ndarray, threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for same, left, right in batch.itertuples(index=False):
                tiles = [[[x[k] for x in side] for k in ("key", "copies", "embedding")] for side in ((left,) if same else (left, right))]
                matrices = [np.array([np.asarray(v, np.float64) for v in t[2]]) for t in tiles]
                i, j = linked_pairs(matrices[0], matrices[-1], rotation, threshold)
                if same:
                    i, j = i[i < j], j[i < j]
                else:
                    j = j + len(matrices[0])
                if len(i):
                    keys, copies = (np.concatenate([t[k] for t in tiles]) for k in (0, 1))
                    links = np.bincount(i, copies[j], len(keys)) + np.bincount(j, copies[i], len(keys))
                    some = np.flatnonzero(links)
                    yield pd.DataFrame({"key": keys[some], "links": links[some].astype(np.int64), "root": keys[smallest_reachable(i, j, len(keys))[some]]})

    return run


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0
    for batch in batches:
        x = np.array([np.asarray(v, np.float64) for v in batch["embedding"]])
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        total = total + x.T @ x
    if np.ndim(total):
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pd.DataFrame({"i": row, "j": column, "v": total.reshape(-1)})


def _moderate(embedding: Column) -> Column:
    """The same direction at a length whose square is neither zero nor infinite.

    Extreme vectors are divided by a power of two, which loses nothing.
    """
    largest = F.array_max(F.transform(embedding, F.abs))
    scale = F.pow(F.lit(2.0), F.floor(F.log2(largest)))
    return F.when(largest.between(1e-100, 1e100), embedding).otherwise(F.transform(embedding, lambda x: x / scale))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    Vectors of equal ``label`` whose cosine is at least ``threshold`` are
    linked.  Vectors that are null, zero, or hold null or non-finite
    components, and those without a label, link with nothing; vectors of
    different lengths are not compared.  Equal vectors are compared once and
    counted each.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    keyed = vectors.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("label", "embedding")))
    same = keyed.where("key is not null").groupBy("key", "label").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    same = stored(same.withColumns({"width": F.size("embedding"), "embedding": _moderate(F.col("embedding"))}), "vectors")
    links = forest = None
    for (width,) in same.select("width").distinct().collect():
        part = same.where(F.col("width") == width)
        # One row per pair of dimensions, summed before the driver sees them.
        moments = part.select("embedding").mapInPandas(_moments, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
        second = np.zeros((width, width))
        second[moments["i"], moments["j"]] = moments["v"]
        rotation = np.linalg.eigh(second)[1][:, ::-1].copy()
        found = stored(_tile_pairs(part, rotation, threshold).mapInPandas(_compare(rotation, threshold), "key long, links long, root long"), "vector-links")
        links = found if links is None else links.unionByName(found)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    ids = same.select("key", "id", "copies")
    forest = links.select("key", "root").distinct().join(ids.select("key", F.col("id").alias("a")), "key")
    forest = forest.join(ids.select(F.col("key").alias("root"), F.col("id").alias("b")), "root").select("a", "b")
    per_class = ids.join(links.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
    rows = stored(keyed.select("vec_id", "key").join(per_class, "key", "left"), "vector-classes")
    edges = forest.unionByName(rows.where("vec_id <> id").select(F.col("vec_id").alias("a"), F.col("id").alias("b")))
    labels = components(edges).withColumnRenamed("id", "vec_id")
    return (
        rows.join(labels, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def _tile_pairs(vectors: DataFrame, rotation: np.ndarray, threshold: float) -> DataFrame:
    """Tiles of neighbouring cells side by side: ``same``, ``left`` and ``right`` lists of vectors."""
    # Unit vectors at the threshold are this far apart, in any direction.
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))

    def cell(axis: int):
        along = F.array(*(F.lit(float(v)) for v in rotation[:, axis]))
        dot = F.aggregate(F.zip_with("embedding", along, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
        return F.floor(dot / norm / reach)

    placed = vectors.withColumns({"x": cell(0), "y": cell(min(1, len(rotation) - 1))})
    sizes = placed.groupBy("label", "x", "y").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = (
        placed.join(sizes, ["label", "x", "y"])
        .withColumn("tile", F.pmod(F.xxhash64("key"), "tiles"))
        .groupBy("label", "x", "y", "tile")
        .agg(F.collect_list(F.struct("key", "copies", "embedding")).alias("held"))
    )
    tiles = stored(tiles, "tiles")
    around = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    left = tiles.select("label", F.explode(around).alias("by"), "x", "y", F.col("tile").alias("t"), F.col("held").alias("left"))
    left = left.select("label", (F.col("x") + F.col("by.dx")).alias("x"), (F.col("y") + F.col("by.dy")).alias("y"), "t", "left", ((F.col("by.dx") == 0) & (F.col("by.dy") == 0)).alias("own"))
    pairs = left.join(tiles, ["label", "x", "y"]).where(~F.col("own") | (F.col("t") <= F.col("tile")))
    return pairs.select((F.col("own") & (F.col("t") == F.col("tile"))).alias("same"), "left", F.col("held").alias("right"))
