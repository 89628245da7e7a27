"""Quality selection by importance resampling.

Two generative models of hashed n-grams are compared: one of target text, known
to be good, and one of all raw text.  A document's weight is the ratio of its
probabilities under the two.  Documents are sampled without replacement in
proportion to their weights: each log weight gets Gumbel noise, and the largest
``k`` sums are taken.

N-grams are byte trigrams, which show case and symbols, and word patterns: how
long ago a word occurred last within a few words, which shows repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stored
from ledgerline.llm.words import chunks, word_hashes
from ledgerline.session import ship_package

BUCKETS = 8192
PATTERNS = 4
TARGET_DOCS = 5000
#: Natural log. Overlapping n-grams count the same evidence several times, so weights are extreme and the bound is wide.
TOLERANCE = 12.0
CAUTION = 5.0
EXACT_ROWS = 5000


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram and the text that it is in."""
    data = np.frombuffer(b"\n\n".join([*texts, b""]), np.uint8).astype(np.uint32)
    grams = (data[:-2] * np.uint32(65599) + data[1:-1]) * np.uint32(65599) + data[2:]
    slots = ((grams * np.uint32(2654435761)) >> np.uint32(19)) % np.uint32(BUCKETS - PATTERNS)
    owner = np.repeat(np.arange(len(texts)), [len(t) + 2 for t in texts])[: len(slots)]
    words, at = word_hashes(texts)
    pattern = np.zeros(len(words), np.int64)
    for back in range(PATTERNS - 1, 0, -1):
        pattern[back:][words[back:] == words[:-back]] = back
    return np.concatenate([slots, BUCKETS - PATTERNS + pattern]), np.concatenate([owner, np.repeat(np.arange(len(texts)), np.diff(at))])


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket's n-grams occur in the texts of ``docs``, plus one."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for group in chunks(list(batch["text"])):
                total += np.bincount(_ngrams(group)[0], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    rows = docs.select("text").mapInPandas(counted, "bucket int, n double").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.ones(BUCKETS)
    counts[rows["bucket"]] += rows["n"]
    return counts


def log_weight(ratio: np.ndarray, text: str | Column = "text") -> Column:
    """Sum of the log probability ratio over a text's n-grams; 0 for null or empty."""

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        found = [np.zeros(0)]
        for group in chunks(list(texts)):
            slots, owner = _ngrams(group)
            found.append(np.bincount(owner, ratio[slots], len(group)))
        return pd.Series(np.concatenate(found))

    return weigh(text)


def fitted_ratio(docs: DataFrame, labels: DataFrame, target_docs: int = TARGET_DOCS) -> np.ndarray:
    """Log ratio of the target to the raw model.

    The target model learns from ``target_docs`` documents labelled as good
    quality, chosen by a hash of their ids; the raw model from all documents.
    Each bucket's ratio is drawn towards 0 by ``CAUTION`` standard errors, so
    that a target model learned from little text does not turn away good text
    that it has not seen.  Without labelled documents there is nothing to prefer and the ratio is 0.
    """
    ship_package(docs.sparkSession)
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_docs)
    target = docs.join(F.broadcast(good), "doc_id", "left_semi")
    if target.isEmpty():
        return np.zeros(BUCKETS)
    good, raw = ngram_counts(target), ngram_counts(docs)
    ratio = np.log(good / good.sum()) - np.log(raw / raw.sum())
    return np.sign(ratio) * np.maximum(0, np.abs(ratio) - CAUTION * np.sqrt(1 / good + 1 / raw))


def sampling_key(weight: Column, *identity: str | Column) -> Column:
    """The log weight with Gumbel noise that depends on the document only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*identity, F.lit("gumbel")), 11) + 0.5) / float(1 << 53)
    return weight - F.log(-F.log(uniform))


def largest_bound(keys: DataFrame, k: int) -> float:
    """The ``k``-th largest value of column ``key``, found by counting.

    Each pass counts values in equal bins and looks into the bin that holds the
    wanted one, until few enough rows are left to order them.
    """
    low, high, n = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if not n or k >= n:
        return float("-inf")
    if k <= 0:
        return float("inf")
    inside, bins = keys, 1000
    while n > EXACT_ROWS and low < high:
        slot = F.least(F.floor((F.col("key") - low) / ((high - low) / bins)), F.lit(bins - 1))
        counts = inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        for bin_ in sorted(counts, key=lambda r: -r["slot"]):
            if k <= bin_["n"]:
                low, high, n = bin_["low"], bin_["high"], bin_["n"]
                break
            k -= bin_["n"]
        inside = keys.where(F.col("key").between(low, high))
    if low == high:
        return low
    return inside.orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]


def bound_for(weighted: DataFrame, tolerance: float = TOLERANCE) -> float:
    """The smallest key that is sampled, from rows of ``weight`` and ``key``.

    ``k`` is the number of documents expected to pass if each was accepted with
    probability ``min(1, exp(tolerance) * weight)``: only text that the raw model
    finds many times likelier than the target model is turned away.
    """
    accepted = F.sum(F.exp(F.least(F.lit(0.0), F.col("weight") + tolerance)))
    return largest_bound(weighted, round(weighted.agg(accepted).first()[0] or 0))


def selected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` of every row of ``docs``.

    Null or empty texts have weight 1; rows of equal ``doc_id`` and text share
    their fate; other columns are ignored.
    """
    ratio = fitted_ratio(docs, labels)
    weighted = docs.select("doc_id", F.xxhash64("text").alias("tie"), log_weight(ratio).alias("weight"))
    weighted = stored(weighted.select("doc_id", "weight", sampling_key(F.col("weight"), "doc_id", "tie").alias("key")), "weights")
    kept = F.col("key") >= bound_for(weighted)
    return weighted.select("doc_id", F.col("weight").alias("log_weight"), F.col("key").alias("sampling_key"), kept.alias("kept"))


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``selected`` keeps, with all their columns."""
    ratio = fitted_ratio(docs, labels)
    key = sampling_key(log_weight(ratio), "doc_id", F.xxhash64("text"))
    weighted = docs.select("doc_id", F.xxhash64("text").alias("tie"), log_weight(ratio).alias("weight"))
    weighted = stored(weighted.select("weight", sampling_key(F.col("weight"), "doc_id", "tie").alias("key")), "weights")
    return docs.where(key >= bound_for(weighted))
