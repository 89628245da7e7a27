"""Mixing document sources to target weights.

A source's words, document after document, form a stream that is cut into
blocks of fixed length.  The mix is made of output shards with a fixed number
of slots.  Each shard draws how many slots every source gets, a multinomial
draw stratified so that counts stay next to their expectation.  A source's
slots, numbered through all shards, visit its blocks in the order of a
pseudorandom permutation of their indexes, and a new permutation begins when
all have been visited.  The blocks are then joined by index.

Everything runs as Spark expressions.  Running totals are taken over groups
first, so that no task orders a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.components import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 64
SHARD_SLOTS = 1024
GROUP = 2000
#: A row of counts stands for many slots, so tasks are measured by these.
TASK_SLOTS = 100_000

#: Primes above any number of blocks: each is coprime to it, so multiplying permutes the indexes.
_PRIMES = (2305843009213693951, 9223372036854775783)


def word_count(text: Column) -> Column:
    """Number of words: runs of characters other than ASCII white space; 0 for null."""
    blank = r"[\x20\x09-\x0D]"
    parts = F.size(F.split(text, blank + "+"))
    edges = F.substr(text, F.lit(1), F.lit(1)).rlike(blank).cast("int") + F.right(text, F.lit(1)).rlike(blank).cast("int")
    return F.when(F.length(text) > 0, parts - edges).otherwise(0).cast("long")


def _uniform(*parts: Column | str) -> Column:
    """A pseudorandom number in [0, 1) that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def running_start(df: DataFrame, key: str, group: str, order: list, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before, per ``key``, by ``group`` and then ``order``."""
    before = Window.partitionBy(key).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    groups = df.groupBy(key, group).agg(F.sum(value).alias("_sum")).select(key, group, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(key, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = df.withColumn("_within", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return within.join(groups, [key, group]).withColumn(name, F.col("_base") + F.col("_within")).drop("_base", "_within")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """``source``, its number ``k``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh as ``weights`` repeated, and
    share ``share`` of all words.  No target exceeds twice its source: in order
    of size by weight, sources are full as long as the level that the rest
    would share lies above theirs.  This works on one row per source.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("k", number)
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("k") % len(weights) + 1).cast("int")))
    most = MOST_REPEATS * F.col("source_size")
    before = Window.orderBy(most / F.col("weight"), "k").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    left = lambda column, total: total - F.coalesce(F.sum(column).over(before), F.lit(0))
    level = left(most, share * F.sum("source_size").over(every)) / left(F.col("weight"), F.sum("weight").over(every))
    sources = sources.withColumn("level", level).withColumn("full", most / F.col("weight") <= F.col("level"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    target = F.when(F.col("full"), most).otherwise(F.least(most.cast("double"), shared * F.col("weight")))
    return sources.select("source", "k", "source_size", target.cast("double").alias("target"))


def drawn_blocks(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix: one row per slot with its ``shard``, source number ``k`` and ``block``.

    A source whose target is twice its size can be drawn a few slots too many;
    those stay empty, so that no block comes a third time.
    """
    every = Window.partitionBy()
    upto = Window.orderBy("k")
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = sources.where("source_size > 0").withColumn("blocks", blocks).withColumn("wanted", F.col("target") * F.col("blocks") / F.col("source_size"))
    sources = sources.select(
        "k", "blocks",
        F.sum("wanted").over(every).alias("slots"),
        ((F.sum("wanted").over(upto) - F.col("wanted")) / F.sum("wanted").over(every)).alias("low"),
        (F.sum("wanted").over(upto) / F.sum("wanted").over(every)).alias("high"),
    )
    last = F.ceil(F.col("slots") / SHARD_SLOTS) - 1
    shards = (
        sources.withColumn("last", last)
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col("last") / GROUP))))
        .repartition("k", "group")
        .withColumn("shard", F.explode(F.sequence(F.col("group") * GROUP, F.least("last", F.col("group") * GROUP + GROUP - 1))))
    )
    held = F.least(F.lit(float(SHARD_SLOTS)), F.round("slots") - F.col("shard") * SHARD_SLOTS)

    def drawn_below(bound: str) -> Column:
        at = F.col(bound) * held
        stratum = F.floor(at + 1e-9)
        return stratum + (_uniform("shard", stratum, F.lit(seed)) < at - stratum).cast("long")

    counts = shards.withColumn("drawn", drawn_below("high") - drawn_below("low")).where("drawn > 0")
    counts = running_start(counts, "k", "group", ["shard"], "drawn", "first")
    total = sources.agg(F.max("slots")).first()[0] or 0
    counts = counts.repartition(int(total // TASK_SLOTS) + 1, "k", "shard")
    slots = counts.select("shard", "k", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("drawn") - 1)).alias("i"))
    slots = slots.where(F.col("i") < MOST_REPEATS * F.col("blocks"))
    turn = F.floor(F.col("i") / F.col("blocks"))
    prime = F.element_at(F.array(*map(F.lit, _PRIMES)), (turn % len(_PRIMES) + 1).cast("int"))
    wide = lambda c: c.cast("decimal(19,0)")
    shift = F.pmod(F.xxhash64("k", turn, F.lit(seed)), "blocks")
    block = (wide(prime % F.col("blocks")) * wide(F.col("i") % F.col("blocks")) + shift) % wide(F.col("blocks"))
    return slots.select("shard", "k", block.cast("long").alias("block"))


def mixed(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """What the mix takes of every document.

    Columns: ``doc_id``, its ``size`` in words, the ``source_size`` and
    ``target`` of its source, and ``taken``: its words in the mix, repeats
    counted, never more than twice its size.  A null or empty text has size 0,
    a null ``source`` is a source of its own, rows of equal ``doc_id`` are
    documents of their own, and other columns are ignored.  The same input and
    seed give the same mix.
    """
    groups = F.lit(max(1, docs.count() // GROUP))
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("tie")), "sizes")
    sources = stored(source_targets(sized), "sources")
    sized = sized.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
    sized = sized.withColumn("group", F.pmod(F.xxhash64("doc_id"), groups))
    sized = stored(running_start(sized, "k", "group", [F.asc_nulls_last("doc_id"), "tie"], "size", "start"), "streams")
    end = F.col("start") + F.col("size")
    spans = sized.where("size > 0").select(
        "k", "start", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block")
    )
    times = drawn_blocks(sources, block_words, seed).groupBy("k", "block").agg(F.count("*").alias("times"))
    overlap = F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    # Merge joins: both sides grow with the corpus, and Spark would broadcast one for its small files.
    taken = spans.join(times.hint("merge"), ["k", "block"]).groupBy("k", "start").agg(F.sum(overlap * F.col("times")).alias("taken"))
    # Where empty documents begin at the same word, only the one with words is taken from.
    own = (sized["k"] == taken["k"]) & (sized["start"] == taken["start"]) & (sized["size"] > 0)
    return sized.join(taken.hint("merge"), own, "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_copies(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all their columns.

    A document whose words are taken 1.3 times on average comes once or, with
    a chance of 0.3 that depends on its id and text only, twice.
    """
    taken = mixed(docs, seed=seed).where("size > 0")
    ratio = taken.groupBy("doc_id").agg((F.sum("taken") / F.sum("size")).alias("_ratio")).withColumnRenamed("doc_id", "_doc_id")
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(ratio.hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("_doc_id")))
    copies = F.floor(F.col("_ratio") + _uniform("row.doc_id", "row.text", F.lit(seed))).cast("int")
    return found.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
