"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer length minus one.  So they share at least half of
the longer word at its start or at its end, and only words that share such a
half have to meet.  They do in tiles: matrices of code points, padded to one
length, of which all pairs are compared at once.  A half that very many words
share fills several tiles, and each pair of tiles is a task's work of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stored
from ledgerline.session import ship_package

LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A word takes the form of a near word that is at least so many times as frequent.
FORM_FACTOR = 2
#: One in so many words of a document loses a letter, as in careless typing.
DROP_ONE_IN = 97
#: Words in a tile, and the most cells of a comparison at a time.
TILE = 1024
CELLS = 1 << 24
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000

_WORD = re.compile("[A-Za-zÀ-ÿ]+")


def typed_words(doc_id: int | None, text: str | None) -> Counter:
    """The words of a document as typed: A-Z in lower case, and a few with one letter missing."""
    runs = Counter(map(itemgetter(0), _WORD.finditer((text or "").encode("utf-8", "replace").lower().decode())))
    start, words = crc32(b"%s:" % ("" if doc_id is None else str(doc_id)).encode()), Counter()
    for run, n in runs.items():
        code = crc32(run.encode(), start)
        if code % DROP_ONE_IN == 0:
            at = code % len(run)
            run = run[:at] + run[at + 1 :]
        if len(run) >= LEAST_LENGTH:
            words[run] += n
    return words


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = Counter()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words.update(typed_words(None if pd.isna(doc_id) else int(doc_id), text))
            if len(words) > COUNTED:
                yield pd.DataFrame({"word": list(words), "n": list(words.values())})
                words.clear()
    yield pd.DataFrame({"word": list(words), "n": list(words.values())})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all frequent words of ``docs``; null texts have none."""
    ship_package(docs.sparkSession)
    counts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _matrix(words: np.ndarray, length: int, backwards: bool = False) -> np.ndarray:
    texts = [w[::-1] if backwards else w for w in words]
    return np.array([t.encode("latin-1") for t in texts], f"S{length}").view(np.uint8).reshape(len(texts), length)


def near_pairs(left: np.ndarray, right: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Places of the near words of ``left``, all of ``length``, and ``right``, not longer; and their common prefixes and suffixes."""
    if not len(left) or not len(right):
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    ways = [(_matrix(left, length, b), _matrix(right, length, b)) for b in (False, True)]
    found, step = [], max(1, CELLS // (len(right) * length))
    for at in range(0, len(left), step):
        # The first differing place; words that do not differ give 0 and are not near.
        prefix, suffix = [(a[at : at + step, None] != b[None]).argmax(2) for a, b in ways]
        i, j = np.nonzero(prefix + suffix >= length - 1)
        found.append((i + at, j, prefix[i, j], suffix[i, j]))
    return tuple(np.concatenate(c) for c in zip(*found))


def _tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """What the words of one tile, or of two, have near each other there: their number and the most frequent."""
    length, side, _, first, second = key
    words, n, part = rows["word"].to_numpy(), rows["n"].to_numpy(), rows["part"].to_numpy()
    long = rows["word"].str.len().to_numpy() == length
    a, b = part == first, part == second
    # Each pair once: words of the full length against each other, then against those one shorter.
    meetings = [(a & long, b & long), (a & long, b & ~long)] + ([(b & long, a & ~long)] if first != second else [])
    ends = []
    for x, y in meetings:
        x, y = np.flatnonzero(x), np.flatnonzero(y)
        i, j, prefix, suffix = near_pairs(words[x], words[y], length)
        half = length // 2
        here = prefix >= half if side == "start" else (suffix >= half) & (prefix < half)
        i, j = x[i[here]], y[j[here]]
        if first == second and len(y) and long[y[0]]:
            i, j = i[i < j], j[i < j]
        ends.append((i, j))
    i, j = (np.concatenate(c) for c in zip(*ends))
    links = pd.DataFrame({"word": words[np.concatenate([i, j])], "near": words[np.concatenate([j, i])], "near_n": n[np.concatenate([j, i])]})
    links["count"] = links.groupby("word")["near"].transform("size")
    best = links.sort_values(["near_n", "near"], ascending=[False, True]).drop_duplicates("word")
    return best[["word", "count", "near_n", "near"]]


def nearest_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """For every word with near ones: ``n_near``, and the most frequent as ``best`` (of several the first in code-point order)."""
    ship_package(words.sparkSession)
    slots = words.count() // tile + 1
    size = F.length("word")
    meets = words.withColumn("length", F.explode(F.array(size, size + 1)))  # as long as its partner, or one shorter
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit("start").alias("side"), F.substring("word", F.lit(1), half).alias("half")),
        F.struct(F.lit("end").alias("side"), F.expr("right(word, CAST(length / 2 AS INT))").alias("half")),
    )
    meets = meets.select("word", "n", "length", F.inline(halves)).withColumn("slot", F.pmod(F.xxhash64("half"), F.lit(slots))).drop("half")
    place = ["length", "side", "slot"]
    room = F.greatest(F.lit(1), F.least(F.lit(tile), F.floor(F.lit(CELLS) / F.col("length"))))
    parts = meets.groupBy(*place).count().withColumn("parts", F.ceil(F.col("count") / room).cast("int")).where("count > 1").drop("count")
    meets = meets.join(parts, place).withColumn("part", F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = meets.withColumn("other", other).select(
        "word", "n", "part", *place, F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")
    )
    found = tiles.groupBy(*place, "first", "second").applyInPandas(_tile, "word string, count long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word"), F.col("near_n").alias("n")))
    return found.groupBy("word").agg(F.sum("count").alias("n_near"), best.alias("best"))


def spelling_variants(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every frequent word of ``docs``.

    ``form`` is the most frequent near word if it is at least twice as frequent
    as the word, else null; ``root`` is where following forms ends.  Null texts
    have no words; rows that repeat a document count again; other columns are
    ignored.
    """
    words = stored(word_counts(docs), "words")
    near = nearest_words(words, tile)
    rows = words.join(near, "word", "left").withColumn("form", F.when(F.col("best.n") >= FORM_FACTOR * F.col("n"), F.col("best")))
    rows = stored(
        rows.select("word", F.col("form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("form.n").alias("form_n")),
        "forms",
    )
    # Forms are ever more frequent, so there are no circles, and each round doubles the steps taken.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "roots")
        if roots.where("onward is not null").isEmpty():
            break
        roots = roots.drop("onward")
    return rows.join(roots.drop("onward"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
