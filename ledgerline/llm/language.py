"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a logistic classifier
over hashed character n-grams predicts whether a text's language has it set.
Decoding weighs each bit's loss by how well that bit was learned and takes the
nearest codeword; when the runner-up is almost as near, the text is flagged as
ambiguous.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import chunks
from ledgerline.session import ship_package

FEATURES = 4096
SAMPLE_DOCS = 3000
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6

_LETTER = re.compile(r"[^\W\d_]")
_BYTES = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # one row of +1 and -1 per language
    weights: np.ndarray  # features and a constant, by bit
    trust: np.ndarray  # share of each bit in the decoding loss


def ngram_features(texts: list[bytes]) -> np.ndarray:
    """Hashed byte bigrams and trigrams of each text, as a unit vector of square roots."""
    data = _BYTES[np.frombuffer(b"\n\n\n".join([b"", *texts, b""]).lower(), np.uint8)]
    pairs = data[:-2] * np.uint32(257) + data[1:-1]
    triples = pairs * np.uint32(263) + data[2:]
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t) + 3 for t in texts])[: len(pairs)] * FEATURES
    counts = np.zeros(len(texts) * FEATURES)
    for grams in (pairs, triples):
        slots = ((grams * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
        counts += np.bincount(owner + slots[: len(owner)], minlength=len(counts))
    x = np.sqrt(counts.reshape(len(texts), FEATURES)).astype(np.float32)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """Codewords for ``n`` languages, far apart from each other; every bit splits the languages."""
    bits, rng, best = max(7, 4 * int(np.ceil(np.log2(max(n, 2))))), np.random.default_rng(7), None
    for _ in range(300):
        code = np.array([rng.permutation(np.arange(n) % 2 * 2 - 1) for _ in range(bits)]).T
        apart = min(((code[i] != code[:i]).sum(1).min() for i in range(1, n)), default=bits)
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


def fit(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Learn from the ``text`` and non-null ``lang`` of ``docs``.

    About ``sample_docs`` documents are used, and never twice as many: as many
    of each language, chosen by a hash of the text and the ``doc_id``, so that
    copies of a text are not all drawn together.
    """
    ship_package(docs.sparkSession)
    docs = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text", "doc_id", F.lit("sample")).alias("draw"))
    counts = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if len(languages) < 2:
        return LanguageModel(languages, np.ones((len(languages), 0)), np.zeros((FEATURES + 1, 0)), np.ones(0))
    each = max(20, sample_docs // len(languages))
    rates = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, each / n))))
    chosen = docs.where(F.pmod("draw", F.lit(1_000_000)) < rates[F.col("lang")] * 1_000_000)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([row.tobytes() for group in chunks(list(texts)) for row in ngram_features(group)])

    chosen = chosen.orderBy(F.pmod("draw", F.lit(1_000_003)), "draw").limit(2 * max(sample_docs, 20 * len(languages)))
    rows = chosen.select("lang", features("text").alias("x")).toPandas()
    x = np.concatenate([np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, FEATURES), np.ones((len(rows), 1), np.float32)], 1)
    codes = codewords(len(languages)).astype(np.float32)
    y = codes[[languages.index(lang) for lang in rows["lang"]]]
    weights, speed, size = np.zeros((FEATURES + 1, y.shape[1]), np.float32), 0.0, 0.0
    for step in range(1, 121):  # Adam on the logistic loss
        gradient = -x.T @ (y / (1 + np.exp(np.clip(y * (x @ weights), -30, 30)))) / len(y) + 1e-5 * weights
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        weights -= 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    right = ((x @ weights) * y > 0).mean(0)
    return LanguageModel(languages, codes, weights, right / right.sum())


def decode(model: LanguageModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest language of each feature row and its share of the likelihood."""
    if len(model.languages) == 1:
        return np.zeros(len(x), np.int64), np.ones(len(x))
    margins = x @ model.weights[:-1] + model.weights[-1]
    loss = np.stack([np.logaddexp(0, -margins * code) @ model.trust for code in model.codes], 1) * len(model.trust)
    share = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), 1 / share.sum(1)


def predicted(model: LanguageModel, text: str | Column = "text") -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``ambiguous`` for a text column.

    The language is ``und``, with score 0, for a null text, one without any
    letter, and when the model has learned no language.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts, found = list(texts), []
        for group in chunks(texts):
            best, score = decode(model, ngram_features(group)) if model.languages else ([0] * len(group), [0.0] * len(group))
            found += zip(best, score)
        known = [bool(model.languages and t and _LETTER.search(t)) for t in texts]
        return pd.DataFrame(
            {
                "lang": [model.languages[b] if k else UNKNOWN for k, (b, _) in zip(known, found)],
                "score": [float(s) if k else 0.0 for k, (_, s) in zip(known, found)],
                "ambiguous": [k and s < AMBIGUOUS_BELOW for k, (_, s) in zip(known, found)],
            }
        )

    return predict(text)


def held_out(doc_id: str, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that models do not learn from; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``ambiguous`` of every row of ``docs``.

    The model learns from three of four documents; the rest are held out.
    """
    docs = docs.select("doc_id", "text", "lang", held_out("doc_id", 4).alias("held_out"))
    found = docs.select("doc_id", "held_out", predicted(fit(docs.where("not held_out"))).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def recognised(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text has a language that stands out; a table without any ``lang`` stays whole."""
    model = fit(docs)
    if not model.languages:
        return docs
    found = predicted(model)
    return docs.where((found["lang"] != UNKNOWN) & ~found["ambiguous"])
