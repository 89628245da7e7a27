"""Ranked lexical search with pipelined term partitioning.

Every search item asks for its terms in all documents.  The terms are dealt to
a few owners, rare ones first, with about as many postings each.  Bundles of
items travel from owner to owner: for each block of documents a bundle carries
the scores gathered so far, is grouped with the owner's postings, and takes
their contributions along.  After the last owner the best documents of each
block are ranked.

Between owners a bundle drops documents that can no longer reach the block's
best ones, whatever the remaining terms add; results stay exact.  A task holds
one block, so common terms and long documents do not gather anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import stored
from ledgerline.llm.words import chunks, run_hashes
from ledgerline.session import ship_package

TOP = 50
OWNERS = 4
BLOCK_DOCS = 2048
#: Terms of the items that are searched together: their statistics are held by the driver and every task.
BUNDLE_TERMS = 200_000
#: A term adds less than this times its weight.
MOST_PER_WEIGHT = 1_000_000

# Letters, digits and everything beyond ASCII.
_TERM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, A-Z as a-z, and the text that each belongs to."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
    inside = _TERM[data]
    change = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = change[0::2], change[1::2]
    borders = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return run_hashes(data, starts, ends), np.searchsorted(borders, starts, "right") - 1


def _item_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        for group in chunks(list(batch["text"])):
            terms, owner = term_hashes(group)
            yield pd.DataFrame({"item_id": batch["item_id"].iloc[at : at + len(group)].to_numpy()[owner], "term": terms.view(np.int64)})
            at += len(group)


def _postings(vocabulary: np.ndarray):
    """Documents with their number of terms, and which of the ``vocabulary`` they hold how often."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for group in chunks(list(batch["text"])):
                terms, owner = term_hashes(group)
                place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[place] == terms
                both, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
                cuts = np.searchsorted(both, np.arange(1, len(group)) * len(vocabulary))
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[at : at + len(group)].to_numpy(),
                        "n": np.bincount(owner, minlength=len(group)),
                        "terms": np.split((both % len(vocabulary)).astype(np.int32), cuts),
                        "times": np.split(times, cuts),
                    }
                )
                at += len(group)

    return find


def _dealt(owner: np.ndarray, owners: int):
    """Postings with the terms of each owner in columns of their own."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = np.array([len(t) for t in batch["terms"]], np.int64)
            terms, times = (np.concatenate([*batch[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("terms", "times"))
            doc, of = np.repeat(np.arange(len(batch)), size), owner[terms]
            out = batch[["row", "doc_id", "n"]]
            for k in range(owners):
                cuts = np.searchsorted(doc[of == k], np.arange(1, len(batch)))
                own = {f"terms{k}": np.split(terms[of == k], cuts), f"times{k}": np.split(times[of == k], cuts)}
                out = out.assign(**{name: pd.Series(values, index=batch.index) for name, values in own.items()})
            yield out

    return deal


def _stage(items: list[tuple[int, np.ndarray]], weights: np.ndarray, owner: np.ndarray, stage: int, docs: int, words: int, top: int):
    """The work of one term owner on a block: add contributions, then drop what cannot win."""
    last = stage == owner.max(initial=0)
    own = [terms[owner[terms] == stage] for _, terms in items]
    rest = [MOST_PER_WEIGHT * int(weights[terms[owner[terms] > stage]].sum()) for _, terms in items]

    def add(key: tuple, bundle: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("row")
        n, ids = block["n"].to_numpy(np.int64), block["doc_id"].to_numpy()
        size = np.array([len(t) for t in block["terms"]], np.int64)
        terms = np.concatenate([*block["terms"], np.zeros(0, np.int32)]).astype(np.int64)
        times = np.concatenate([*block["times"], np.zeros(0, np.int64)]).astype(np.int64)
        doc = np.repeat(np.arange(len(block)), size)
        order = np.argsort(terms, kind="stable")
        terms, times, doc = terms[order], times[order], doc[order]
        length = 50 + 50 * n * docs // max(words, 1)
        gain = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        carried = {i: (d, s) for i, d, s in zip(bundle["item"], bundle["docs"], bundle["scores"])}
        out = []
        for i, mine in enumerate(own):
            scores = np.zeros(len(block), np.int64)
            if i in carried:
                scores[carried[i][0]] = carried[i][1]
            for a, b in zip(np.searchsorted(terms, mine), np.searchsorted(terms, mine, "right")):
                scores[doc[a:b]] += gain[a:b]
            if last:
                best = np.flatnonzero(scores)
                best = best[np.lexsort((ids[best], -scores[best]))][:top]
            else:
                bar = np.partition(scores, -top)[-top] if len(scores) >= top else 0
                best = np.flatnonzero((scores > 0) & (scores + rest[i] >= bar))
            if len(best):
                out.append((i, ids[best] if last else best, scores[best]))
        return pd.DataFrame(out, columns=["item", "docs", "scores"]).assign(block=key[0])

    return add


def _bundle_results(docs: DataFrame, terms: DataFrame, top: int, block_docs: int) -> DataFrame:
    """The best documents for the items whose distinct ``terms`` are given."""
    spark = docs.sparkSession
    asked = terms.toPandas()
    vocabulary = np.unique(asked["term"].to_numpy(np.int64).view(np.uint64))
    items = [(item, np.searchsorted(vocabulary, np.sort(rows.to_numpy(np.int64).view(np.uint64)))) for item, rows in asked.groupby("item_id")["term"]]
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    found = found.mapInPandas(_postings(vocabulary), "doc_id long, n long, terms array<int>, times array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "postings")
    n_docs, n_words = found.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    # Owners have terms of about the same frequency and as many postings each, rare terms first.
    order = np.argsort(frequency, kind="stable")
    owner = np.zeros(len(vocabulary), np.int64)
    owner[order] = np.minimum(OWNERS * np.cumsum(frequency[order]) // (frequency.sum() + 1), OWNERS - 1)
    owner = np.unique(owner, return_inverse=True)[1]

    owners = int(owner.max(initial=0)) + 1
    columns = "".join(f", terms{k} array<int>, times{k} array<long>" for k in range(owners))
    dealt = stored(found.mapInPandas(_dealt(owner, owners), f"row long, doc_id long, n long{columns}"), "dealt-postings")
    blocks = found.count() // block_docs + 1
    schema = "item int, docs array<long>, scores array<long>, block int"
    bundles = spark.createDataFrame([], schema)
    for k in range(owners):
        part = dealt.select("row", "doc_id", "n", F.col(f"terms{k}").alias("terms"), F.col(f"times{k}").alias("times"))
        part = part.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
        left, right = (df.repartition(blocks, "block").groupBy("block") for df in (bundles, part))
        bundles = left.cogroup(right).applyInPandas(_stage(items, weights, owner, k, n_docs, n_words, top), schema)
    names = spark.createDataFrame([(i, int(item)) for i, (item, _) in enumerate(items)], "item int, item_id long")
    best = bundles.select("item", F.inline(F.arrays_zip(F.col("docs").alias("doc_id"), F.col("scores").alias("score"))))
    return best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def ranked(docs: DataFrame, items: DataFrame, top: int = TOP, block_docs: int = BLOCK_DOCS, bundle_terms: int = BUNDLE_TERMS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best rows of ``docs`` for each of ``items``.

    Equal scores are ranked by ascending ``doc_id``.  Null texts have no terms.
    Rows that repeat an ``item_id`` are one item with the terms of all; those
    without one ask for nothing.  Rows that repeat a ``doc_id`` are ranked each
    by its own text; those without one are left out.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
    terms = stored(items.mapInPandas(_item_terms, "item_id long, term long").distinct(), "item-terms")
    bundles = terms.count() // bundle_terms + 1
    of = F.pmod(F.xxhash64("item_id"), F.lit(bundles))
    empty = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    found = [_bundle_results(docs, terms.where(of == b), top, block_docs) for b in range(bundles) if not terms.where(of == b).isEmpty()]
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    best = reduce(DataFrame.unionByName, found, empty).withColumn("rank", place).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")
