"""Exact duplicates by an extendible-hash index on shared files.

Every text has a 64-bit key.  The index holds one entry for each distinct
text, in buckets named by the first bits of the key.  A directory says how many
bits a bucket has: it starts with one bucket for all keys, and as long as a
bucket is overfull, the directory doubles and the bucket splits in two.  Equal
keys cannot be split; they form a chain, told apart by the texts themselves.

Texts are compared byte by byte where copies are grouped, which happens before
rows move: a text with very many copies costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import stored
from ledgerline.session import new_run_dir

#: Entries of a bucket that is not split further, and the most bits of the directory.
BUCKET_ENTRIES = 1 << 18
MOST_BITS = 16
KEY_BITS = 64

# White space other than a single blank.
_UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def evenly_spaced(text: str | Column) -> Column:
    """The text with every run of white space as one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), _UNEVEN_SPACE, " ")


def _cell(key: str) -> Column:
    return F.shiftrightunsigned(F.col(key), KEY_BITS - MOST_BITS).cast("int")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For each ``cell`` (the first bits of a key): the ``depth`` and ``bucket`` its entries belong to.

    Each depth is the directory doubled once more; a cell takes the first at
    which its bucket is not overfull.  At most ``2 ** MOST_BITS`` rows.
    """
    cells = entries.groupBy(_cell("key").alias("cell")).count()
    doubled = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS))))
    doubled = doubled.withColumn("bucket", F.expr(f"shiftright(cell, {MOST_BITS} - depth)"))
    full = doubled.groupBy("depth", "bucket").agg(F.sum("count").alias("entries"))
    fitting = doubled.join(full, ["depth", "bucket"]).where((F.col("entries") <= bucket_entries) | (F.col("depth") == MOST_BITS))
    return fitting.groupBy("cell").agg(F.min(F.struct("depth", "bucket")).alias("at")).select("cell", "at.*")


def build_index(docs: DataFrame, key_bits: int = KEY_BITS, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The index of all distinct texts of ``docs``, written to shared files by bucket and read back.

    An entry has the ``key``, the text's ``text_sha256``, which tells the links
    of a chain apart, the smallest ``doc_id`` as ``keep_id``, and
    ``group_size``, the number of rows with that text.  Fewer ``key_bits``
    make chains longer.
    """
    texts = docs.select("doc_id", evenly_spaced("text").alias("text")).withColumn("key", _key("text", key_bits))
    entries = texts.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = stored(entries.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "index-entries")
    placed = entries.withColumn("cell", _cell("key")).join(F.broadcast(directory(entries, bucket_entries)), "cell").drop("cell")
    path = new_run_dir(docs.sparkSession, "text-index")
    placed.hint("rebalance", "depth", "bucket").sortWithinPartitions("depth", "bucket", "key").write.partitionBy("depth", "bucket").parquet(path)
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in entries.schema)}, depth int, bucket int"
    return docs.sparkSession.read.schema(schema).parquet(path)


def _key(text: str, key_bits: int) -> Column:
    hashed = F.xxhash64(text)
    return hashed if key_bits == KEY_BITS else F.shiftleft(F.shiftrightunsigned(hashed, KEY_BITS - key_bits), KEY_BITS - key_bits)


def exact_duplicates(docs: DataFrame, key_bits: int = KEY_BITS, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row of ``docs``.

    Texts are equal when they are identical with every run of white space as
    one blank; null counts as empty.  Of equal texts the row with the smallest
    ``doc_id`` is kept.  Rows that repeat a ``doc_id`` with the same text all
    count, and are kept together.  A row without ``doc_id`` is kept only if no
    row with its text has one.  Other columns are ignored.
    """
    index = build_index(docs, key_bits, bucket_entries)
    texts = docs.select("doc_id", evenly_spaced("text").alias("text"))
    rows = texts.select("doc_id", _key("text", key_bits).alias("key"), F.sha2("text", 256).alias("text_sha256"))
    found = rows.join(index.drop("depth", "bucket"), ["key", "text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", F.equal_null("doc_id", "keep_id").alias("kept"), "text_sha256")
