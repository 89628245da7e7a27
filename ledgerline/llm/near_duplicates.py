"""Near-duplicate documents by min-max hashing of word shingles.

Every permutation of the shingle hashes gives two signature values, the
smallest and the largest, for one evaluation.  Four values make a band;
documents that agree in a band are compared.

Documents of equal sets form a class and take part once.  Inside a band's
bucket, a few pivots are compared with all other classes and then leave it.
Links found merge components, and classes of one component are not compared
again.  Rounds go on, each with many times as many pivots, until no bucket
holds several components.  The comparisons within a group of near-duplicates thus
grow with its size, not with the square of it, and no candidate is left out.

A comparison first looks at parities: every shingle flips one of 2048 bits, so
the bits in which two documents differ are at most the shingles in which they
differ.  Pairs with too many are certainly not similar; the full sets decide on
the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import words
from ledgerline.llm.components import components, stored
from ledgerline.session import ship_package

WIDTH = 5
PERMUTATIONS = 65
BAND_ROWS = 4
SIMILARITY_PERCENT = 75
PIVOTS = 2
PIVOT_GROWTH = 32
PARITY_BITS = 2048
#: A broadcast of at most 2**18 rows; with more ids than bits it lets all rows pass.
FILTER_BITS = 1 << 24


def min_max_signatures(sets: list[np.ndarray], permutations: int = PERMUTATIONS) -> np.ndarray:
    """A row of ``2 * permutations`` values per non-empty set: minima and maxima in turn."""
    keys = np.random.default_rng(20).integers(1, 1 << 63, (permutations, 2), np.uint64)
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), 2 * permutations), np.uint64)
    for i, (shift, factor) in enumerate(keys):
        ranks = (flat ^ shift) * (factor | np.uint64(1))
        out[:, 2 * i] = np.minimum.reduceat(ranks, starts)
        out[:, 2 * i + 1] = np.maximum.reduceat(ranks, starts)
    return out


def _bands(signatures: np.ndarray, rows: int) -> np.ndarray:
    # Neighbouring columns are one permutation's minimum and maximum; a band takes them from distinct ones.
    ordered = np.concatenate([signatures[:, 0::2], signatures[:, 1::2]], axis=1)
    bands = np.empty((len(ordered), ordered.shape[1] // rows), np.uint64)
    for i in range(bands.shape[1]):
        key = np.full(len(ordered), i + 1, np.uint64)
        for column in ordered[:, i * rows : (i + 1) * rows].T:
            key = words.mix(key ^ column)
        bands[:, i] = key
    return bands.view(np.int64)


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` groups of hashes, whether the set holds an odd number of it, as 64-bit words."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        for group in words.chunks(list(batch["text"])):
            sets = words.shingle_sets(group, WIDTH)
            full = [s for s in sets if len(s)]
            bands = iter(_bands(min_max_signatures(full), BAND_ROWS)) if full else iter(())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].iloc[at : at + len(group)].to_numpy(),
                    "n_shingles": [len(s) for s in sets],
                    "digest": [f"{s.sum(dtype=np.uint64):016x}{np.bitwise_xor.reduce(words.mix(s)):016x}" if len(s) else None for s in sets],
                    "bands": [next(bands) if len(s) else None for s in sets],
                    "parities": [parities(s) if len(s) else None for s in sets],
                }
            )
            at += len(group)


def _shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        for group in words.chunks(list(batch["text"])):
            ids = batch["id"].iloc[at : at + len(group)].to_numpy()
            yield pd.DataFrame({"id": ids, "shingles": [s.view(np.int64) for s in words.shingle_sets(group, WIDTH)]})
            at += len(group)


def _may_be_similar() -> Column:
    """Whether the parities of ``left`` and ``right`` leave room for the similarity asked for."""
    differing = reduce(add, (F.bit_count(F.col("left.parities")[i].bitwiseXOR(F.col("right.parities")[i])) for i in range(PARITY_BITS // 64)))
    return (100 + SIMILARITY_PERCENT) * differing <= (100 - SIMILARITY_PERCENT) * (F.col("left.n") + F.col("right.n"))


def _among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is one of the distinct ``ids``.

    A table of ``FILTER_BITS`` bits, one set for the hash of each id, first
    rules out nearly all others where they are read, so their texts do not move.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).cast("int")
    word, bit = F.shiftright(slot, 6), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64(id), {FILTER_BITS}) AS INT) & 63)")
    filled = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    likely = docs.withColumn("word", word).join(F.broadcast(filled), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    # Not a semi-join: that would be moved before the filter.
    return likely.drop("word", "bits").join(ids, "id")


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` of documents ``a`` and ``b`` whose full shingle sets are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = _among(docs.select(F.col("doc_id").alias("id"), "text"), ids)
    sets = stored(sets.mapInPandas(_shingles, "id long, shingles array<long>"), "shingles")
    shared = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(100 * shared >= SIMILARITY_PERCENT * (F.size("left") + F.size("right") - shared))
        .select(pairs.columns)
    )


def _moved(rows: DataFrame, moves: DataFrame) -> DataFrame:
    """``rows`` with each ``component_id`` replaced by the one that ``moves`` merges it into."""
    moves = moves.select(F.col("id").alias("component_id"), F.col("component_id").alias("merged"))
    return rows.join(moves, "component_id", "left").withColumn("component_id", F.coalesce("merged", "component_id")).drop("merged")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked when their sets of five-word shingles have a Jaccard
    similarity of at least 0.75; a component is named by its smallest
    ``doc_id``, and that document is kept.  Null or wordless texts have no
    shingles and link with nothing.  Rows that share a ``doc_id`` are one
    document with several texts, linked by any of them.  Rows without a
    ``doc_id`` link with nothing and are kept.  Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, n_shingles long, digest string, bands array<long>, parities array<long>"
    sketches = stored(docs.mapInPandas(_sketch, schema), "sketches")
    usable = sketches.where("doc_id is not null and digest is not null")
    sketch = F.any_value(F.struct("bands", "parities", F.col("n_shingles").alias("n")))
    classes = stored(usable.groupBy("digest").agg(F.min("doc_id").alias("id"), sketch.alias("sketch")).select("digest", "id", "sketch.*"), "classes")
    labels = usable.select("doc_id", "digest").join(classes.select("digest", F.col("id").alias("component_id")), "digest").drop("digest")
    labels = stored(labels, "labels")

    # Several texts under one doc_id connect their classes.
    several = labels.groupBy("doc_id").agg(F.min("component_id").alias("b"), F.max("component_id").alias("high")).where("b < high")
    moves = [stored(components(labels.join(several, "doc_id").select(F.col("component_id").alias("a"), "b")), "moves")]
    members = _moved(classes.select("id", F.explode("bands").alias("band"), F.col("id").alias("component_id")), moves[0])
    sketched, pivots = False, PIVOTS
    while True:
        draw = F.xxhash64("id", F.lit(pivots))
        buckets = members.groupBy("band").agg(
            F.min(draw).alias("first"), F.count("*").alias("size"), F.min("component_id").alias("low"), F.max("component_id").alias("high")
        )
        drawn = (draw == F.col("first")) | (F.pmod(draw, F.col("size")) < pivots)
        members = members.join(buckets.where("low <> high"), "band").withColumn("pivot", drawn).drop("first", "size", "low", "high")
        if not sketched:  # most classes share no bucket and need no parities
            members, sketched = members.join(classes.select("id", "n", "parities"), "id"), True
        members = stored(members, "members")
        if members.isEmpty():
            break
        met = members.alias("left").join(members.where("pivot").alias("right"), "band")
        met = met.where((F.col("left.component_id") != F.col("right.component_id")) & _may_be_similar())
        ends = [F.struct(F.col(f"{side}.id"), F.col(f"{side}.component_id")) for side in ("left", "right")]
        pairs = met.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b"))
        pairs = pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.component_id").alias("from"), F.col("b.component_id").alias("to"))
        found = _verified(docs, stored(pairs.distinct(), "pairs"))
        moves.append(stored(components(found.select(F.col("from").alias("a"), F.col("to").alias("b"))), "moves"))
        members, pivots = _moved(members.where("not pivot").drop("pivot"), moves[-1]), PIVOT_GROWTH * pivots
    labels = reduce(_moved, moves, labels).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(labels, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns; one of several rows with one ``doc_id``."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    rest = docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    return rest.withColumn("_tie", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).dropDuplicates(["doc_id", "_tie"]).drop("_tie")
