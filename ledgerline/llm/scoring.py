"""Language-model scores from a log-bilinear neural model over word classes.

A token's probability is that of its class given the classes before it, times
that of the word within its class.  The first factor is a log-bilinear model:
the context's class vectors, weighted by position, predict the next class's
vector.  It is trained in numpy with noise-contrastive estimation: a sample of
documents gives a first model, from which tasks go on in parallel, each over its
share of all training tokens, and the mean of their models is used.  Documents
are dealt to tasks by hash, so every task sees all sources and languages.
Batched matrix products then give log probabilities normalised over all
classes.  The second factor comes from the counts of all training words, smoothed
by one, with one unseen word in every class.

The commonest words and a text's end are classes of their own.  Other words
are classed by their last two bytes, so unseen words have a class too.

Counts of common words go to every task: at most ``1 / COMMON_SHARE`` words can
have that share of all tokens.  Occurrences of rarer words are joined with
their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stored
from ledgerline.llm.language import held_out
from ledgerline.llm.words import chunks, word_hashes
from ledgerline.session import ship_package

CLASSES = 128
OWN_CLASSES = 32  # the end of a text, then the commonest words
CONTEXT = 4
WIDTH = 24
NOISE = 100  # classes drawn for each batch of examples
STEPS = 3000
SAMPLE_DOCS = 3000  # for the first model
TASK_TOKENS = 1_000_000
BATCH = 512
COMMON_SHARE = 2e-6
END = np.uint64(1)  # stands for the end of a text among hashed words


@dataclass
class ClassModel:
    """Parameters of the log-bilinear model."""

    context: np.ndarray  # class vectors in a context, with one row for what lies before a text
    position: np.ndarray  # weight of each vector component by distance
    target: np.ndarray
    bias: np.ndarray

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.context, self.position, self.target, self.bias

    def log_probabilities(self, previous: np.ndarray) -> np.ndarray:
        """Natural log probabilities of all classes after each row of ``CONTEXT`` classes."""
        predicted = sum(self.context[previous[:, j]] * self.position[j] for j in range(previous.shape[1]))
        scores = predicted @ self.target.T + self.bias
        scores -= scores.max(1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed tokens, their endings' classes, and where each text begins; every text closes with an end token."""
    words, at, last = word_hashes(texts, endings=True)
    places = np.arange(len(words)) + np.repeat(np.arange(len(texts)), np.diff(at))
    ends = at[1:] + np.arange(len(texts))
    hashed, classes = np.full(len(words) + len(texts), END, np.uint64), np.zeros(len(words) + len(texts), np.int64)
    hashed[places] = words
    classes[places] = OWN_CLASSES + (last * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % (CLASSES - OWN_CLASSES)
    return hashed, classes, np.concatenate([[0], ends + 1])


def contexts(classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The ``CONTEXT`` classes before each token; ``CLASSES`` where a text has not begun."""
    place = np.arange(len(classes)) - np.repeat(starts[:-1], np.diff(starts))
    before = np.full((len(classes), CONTEXT), CLASSES)
    for j in range(CONTEXT):
        inside = np.flatnonzero(place > j)
        before[inside, j] = classes[inside - j - 1]
    return before


@dataclass
class Learner:
    """A model in training: noise-contrastive estimation with AdaGrad steps."""

    model: ClassModel
    sums: list[np.ndarray]  # squared gradients so far, one array for each of the model's
    noise: np.ndarray  # how often each class is drawn

    def step(self, classes: np.ndarray, previous: np.ndarray, rng: np.random.Generator) -> None:
        """Tell the real next classes from classes drawn by frequency."""
        model, log_noise = self.model, np.log(NOISE * self.noise)
        drawn = rng.choice(CLASSES, NOISE, p=self.noise)
        vectors = [model.context[previous[:, j]] for j in range(CONTEXT)]
        predicted = sum(v * p for v, p in zip(vectors, model.position))
        real = np.einsum("nd,nd->n", predicted, model.target[classes]) + model.bias[classes] - log_noise[classes]
        false = predicted @ model.target[drawn].T + model.bias[drawn] - log_noise[drawn]
        real_error = 1 / (1 + np.exp(-np.clip(real, -30, 30))) - 1
        false_error = 1 / (1 + np.exp(-np.clip(false, -30, 30)))
        back = real_error[:, None] * model.target[classes] + false_error @ model.target[drawn]
        target = _summed_rows(classes, real_error[:, None] * predicted, CLASSES)
        np.add.at(target, drawn, false_error.T @ predicted)
        bias = np.bincount(classes, real_error, CLASSES) + np.bincount(drawn, false_error.sum(0), CLASSES)
        context = sum(_summed_rows(previous[:, j], back * model.position[j], CLASSES + 1) for j in range(CONTEXT))
        position = np.stack([np.einsum("nd,nd->d", back, v) for v in vectors])
        for values, gradient, total in zip(model.arrays(), (context, position, target, bias), self.sums):
            total += gradient**2
            values -= 0.1 * gradient / np.sqrt(total)


def _summed_rows(at: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows that belong to each of ``n`` places."""
    width = rows.shape[1]
    return np.bincount((at[:, None] * width + np.arange(width)).ravel(), rows.ravel(), n * width).reshape(n, width)


def first_learner(classes: np.ndarray, before: np.ndarray, steps: int = STEPS, seed: int = 0) -> Learner:
    """A learner after ``steps`` batches drawn from the given tokens."""
    rng = np.random.default_rng(seed)
    noise = (np.bincount(classes, minlength=CLASSES) + 1.0) / (len(classes) + CLASSES)
    model = ClassModel(rng.normal(0, 0.1, (CLASSES + 1, WIDTH)), np.ones((CONTEXT, WIDTH)), rng.normal(0, 0.1, (CLASSES, WIDTH)), np.log(noise))
    learner = Learner(model, [np.full_like(p, 1e-6) for p in model.arrays()], noise)
    for _ in range(steps if len(classes) else 0):
        rows = rng.integers(0, len(classes), BATCH)
        learner.step(classes[rows], before[rows], rng)
    return learner


def train(classes: np.ndarray, before: np.ndarray, steps: int = STEPS, seed: int = 0) -> ClassModel:
    """The model learned from tokens held in memory."""
    return first_learner(classes, before, steps, seed).model


def trained_on_all(coded: DataFrame, learner: Learner, tokens: int) -> ClassModel:
    """The mean of models that go on from ``learner``, each over its share of the texts.

    ``coded`` has a text's ``key`` and its tokens' ``classes``, one byte each;
    every token is an example once.
    """

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, rng, seen = deepcopy(learner), np.random.default_rng(0), 0
        for batch in batches:
            for _, group in batch["classes"].groupby(batch["classes"].map(len).cumsum() // TASK_TOKENS):
                classes = np.frombuffer(b"".join(group), np.uint8).astype(np.int64)
                before = contexts(classes, np.cumsum([0, *map(len, group)]))
                order = rng.permutation(len(classes))
                for i in range(0, len(order), BATCH):
                    own.step(classes[order[i : i + BATCH]], before[order[i : i + BATCH]], rng)
                seen += len(classes)
        if seen:
            values = np.concatenate([a.ravel() for a in own.model.arrays()])
            yield pd.DataFrame({"place": np.arange(len(values)), "value": values * seen, "n": seen})

    tasks = max(1, round(tokens / TASK_TOKENS))
    models = coded.repartition(tasks, "key").sortWithinPartitions("key").mapInPandas(learned, "place int, value double, n long")
    mean = models.groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("place")["value"].to_numpy()
    arrays = learner.model.arrays()
    if not len(mean):
        return learner.model
    parts = np.split(mean, np.cumsum([a.size for a in arrays])[:-1])
    return ClassModel(*(p.reshape(a.shape).astype(np.float32) for p, a in zip(parts, arrays)))


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [tokens(group)[:2] for group in chunks(list(batch["text"]))]
        if found:
            words, first, n = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "class": np.concatenate([c for _, c in found])[first], "n": n})


def scored(docs: DataFrame) -> DataFrame:
    """Scores of all documents by a model that learns from six of seven.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (unigrams smoothed by one) and
    ``score``, both the log10 probability of the text.  Words are lower-cased
    runs of characters other than ASCII white space, and each text closes with
    an end token, so a null or empty text has one token.  Documents without an
    id are learned from; repeated rows are scored alike; other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", "text", held_out("doc_id", 7).alias("held_out"), F.xxhash64("doc_id", "text").alias("key"))
    training = docs.where("not held_out")
    counts = training.select("text").mapInPandas(_counted, "word long, class int, n long").groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    total, distinct, documents = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == int(END), F.col("n")))).first()
    total, bar = total or 0, max(2.0, COMMON_SHARE * (total or 0))
    common = counts.where(F.col("n") >= bar).orderBy(F.desc("n"), "word").toPandas()
    common_words = common["word"].to_numpy(np.int64).view(np.uint64)
    own = [w for w in common_words[:OWN_CLASSES] if w != END][: OWN_CLASSES - 1]
    common["class"] = [0 if w == END else own.index(w) + 1 if w in own else c for w, c in zip(common_words[: OWN_CLASSES], common["class"][: OWN_CLASSES])] + list(common["class"][OWN_CLASSES:])
    sizes = np.zeros((2, CLASSES))
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        sizes[:, r["class"]] += r["n"], r["v"]
    before_own = counts.where(F.col("word").isin([int(np.int64(w.astype(np.int64))) for w in own])).collect() if own else []
    for r in before_own:  # words that became classes of their own leave the class of their ending
        sizes[:, r["class"]] -= r["n"], 1
        sizes[:, own.index(np.uint64(r["word"] % (1 << 64))) + 1] += r["n"], 1
    in_class = np.log10(sizes.sum(0) + 1)
    order = np.argsort(common_words)
    table = common_words[order], common["class"].to_numpy(np.int64)[order], np.log10(common["n"].to_numpy(float)[order] + 1)

    def looked_up(group: list[bytes]) -> tuple[np.ndarray, ...]:
        """Tokens, classes, log counts, whether the count is known here, and the texts' starts."""
        words, classes, starts = tokens(group)
        logs, known = np.zeros(len(words)), np.zeros(len(words), bool)
        if len(table[0]):
            distinct_words, inverse = np.unique(words, return_inverse=True)
            at = np.minimum(np.searchsorted(table[0], distinct_words), len(table[0]) - 1)
            known = (table[0][at] == distinct_words)[inverse]
            at = at[inverse]
            classes, logs = np.where(known, table[1][at], classes), np.where(known, table[2][at], 0.0)
        return words, classes, logs, known, starts

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, at = batch["key"].to_numpy(), 0
            for group in chunks(list(batch["text"])):
                _, classes, _, _, starts = looked_up(group)
                found = [classes[a:b].astype(np.uint8).tobytes() for a, b in zip(starts[:-1], starts[1:])]
                yield pd.DataFrame({"key": keys[at : at + len(group)], "classes": found})
                at += len(group)

    rate = min(1.0, SAMPLE_DOCS / max(documents or 0, 1))
    learnable = training.select("key", "text")
    sample = learnable.where(F.pmod("key", F.lit(1_000_000)) < rate * 1_000_000).mapInPandas(coded, "key long, classes binary").toPandas()["classes"]
    flat = np.frombuffer(b"".join(sample), np.uint8).astype(np.int64)
    learner = first_learner(flat, contexts(flat, np.cumsum([0, *map(len, sample)])))
    model = trained_on_all(learnable.mapInPandas(coded, "key long, classes binary"), learner, total)

    def rare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, at = batch["key"].to_numpy(), 0
            for group in chunks(list(batch["text"])):
                words, _, _, known, starts = looked_up(group)
                owner = np.repeat(np.arange(len(group)), np.diff(starts))[~known]
                yield pd.DataFrame({"key": keys[at + owner], "word": words[~known].view(np.int64)})
                at += len(group)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for group in chunks(list(batch["text"])):
                _, classes, logs, known, starts = looked_up(group)
                given = np.empty(len(classes))
                previous = contexts(classes, starts)
                for i in range(0, len(classes), 4096):
                    chosen = model.log_probabilities(previous[i : i + 4096])
                    given[i : i + 4096] = chosen[np.arange(len(chosen)), classes[i : i + 4096]]
                part = batch.iloc[at : at + len(group)][["doc_id", "held_out", "key"]].reset_index(drop=True)
                part["doc_id"] = part["doc_id"].astype("Int64")
                part["n_tokens"] = np.diff(starts)
                part["common"] = np.add.reduceat(known.astype(np.int64), starts[:-1])
                part["logs"] = np.add.reduceat(logs, starts[:-1])
                part["model"] = np.add.reduceat(given / np.log(10) - in_class[classes], starts[:-1])
                yield part
                at += len(group)

    sums = docs.mapInPandas(summed, "doc_id long, held_out boolean, key long, n_tokens long, common long, logs double, model double")
    # Repeated rows send their rare words once each; the mean over the rows is that of one.
    copies = docs.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1")
    seen = counts.where(F.col("n") < bar).select("word", "n")
    rest = docs.select("key", "text").mapInPandas(rare, "key long, word long").join(seen, "word")
    rest = rest.groupBy("key").agg(F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"), F.count("*").alias("rare"))
    found = sums.join(rest, "key", "left").join(copies, "key", "left")
    times = F.coalesce("copies", F.lit(1))
    logs = F.col("logs") + F.coalesce(F.col("rare_logs") / times, F.lit(0.0))
    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("common") + F.coalesce(F.col("rare") / times, F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (logs + F.col("model")).alias("score"),
    )
