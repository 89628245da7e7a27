"""I-Match fingerprints: hashes of the informative terms of a text.

Terms that occur in too many or too few documents say little about which
text this is, so only the terms inside a band of document frequency count.
Their sorted set is hashed under several randomised lexicons.  A randomised
lexicon is a chain of nested subsets, each half as large as the one before:
the terms whose hash agrees with the lexicon's random number in one more
leading bit.  A text is hashed over the smallest subset that still holds one
of its terms.  Short and long texts alike thus depend on one
to three terms per lexicon, and the share of equal hashes tells how much of
their terms two texts have in common.

Everything runs as Spark expressions.  The band's lexicon is broadcast: with
``d`` distinct terms in the average document at most ``d / rarest`` terms can
reach a document share of ``rarest``, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

RAREST = 0.0015
#: Above the share of the largest group of near copies to expect, a third of all
#: documents: the group's own terms have to stay in the band.
MOST_COMMON = 0.5
LEXICONS = 16
BLOCK_DOCS = 2000
MAX_BLOCKS = 4096

#: Stands in every text's term list, so that texts without informative terms keep a row.
_ANCHOR = 0


def term_hashes(text: Column) -> Column:
    """Distinct hashed terms of a text: runs of letters and digits, in lower case."""
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def band_lexicon(docs: DataFrame, text: str = "text", rarest: float = RAREST, most_common: float = MOST_COMMON) -> DataFrame:
    """Hashed terms (column ``term``) whose share of documents lies in the band.

    In a corpus so small that no term could qualify, terms of a single
    document do.
    """
    n = docs.count()
    return (
        docs.select(F.explode(term_hashes(F.col(text))).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("docs"))
        .where(F.col("docs").between(rarest * n, max(most_common * n, 1.0)))
        .select("term")
    )


def signature(terms: Column, lexicons: int = LEXICONS) -> Column:
    """One hash per randomised lexicon of an array of hashed terms."""

    def under(lexicon: Column) -> Column:
        ranks = F.transform(terms, lambda t: F.shiftrightunsigned(t.bitwiseXOR(lexicon), 1))
        # Arrays of one element bind values to names, so that each is computed once.
        bounded = F.transform(F.array(ranks), lambda r: F.struct(r.alias("ranks"), _power_above(F.array_min(r)).alias("bound")))
        smallest = F.transform(bounded, lambda s: F.filter(s["ranks"], lambda x: x < s["bound"]))
        return F.xxhash64(F.sort_array(F.get(smallest, F.lit(0))))

    return F.transform(F.array(*(F.xxhash64(F.lit(i)) for i in range(lexicons))), under)


def _power_above(rank: Column) -> Column:
    """The power of two above a rank: the bound of the smallest nested subset that holds it."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(rank)))


def as_text(sig: Column) -> Column:
    """A signature as text: eight hexadecimal digits per lexicon."""
    return F.concat_ws("", F.transform(sig, lambda x: F.lpad(F.lower(F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")))


def likeness(a: Column, b: Column) -> Column:
    """Share of lexicons under which two signatures agree, 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def _ordered_blocks(docs: DataFrame, block_docs: int) -> DataFrame:
    """Documents in blocks of neighbouring ids, each block closed by its successor.

    ``block`` numbers ranges of ``doc_id``.  Going down the ids, the document
    after a block's last is the highest of the block below, so that document
    stands in both, marked ``tail`` in the upper one; the highest of all closes
    the lowest block.  Any order-dependent step then needs one block only.
    """
    n = docs.count()
    blocks = max(1, min(MAX_BLOCKS, n // block_docs))
    shares = [(i + 1) / blocks for i in range(blocks)]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100_000).alias("b")).first()["b"] or []))
    if not bounds:
        return docs.withColumns({"block": F.lit(0), "tail": F.lit(False)})
    bound = F.expr(f"array({','.join(f'{b}L' for b in bounds)})")
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    below = F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(F.get(bound, at + step - 1) < F.col("doc_id"), at + step).otherwise(at),
    )
    closes = F.get(bound, F.col("own")) == F.col("doc_id")
    upper = F.pmod(F.col("own") + 1, F.lit(len(bounds)))
    places = F.when(
        closes,
        F.array(F.struct(F.col("own").alias("block"), F.lit(False).alias("tail")), F.struct(upper.alias("block"), F.lit(True).alias("tail"))),
    ).otherwise(F.array(F.struct(F.col("own").alias("block"), F.lit(False).alias("tail"))))
    return docs.withColumn("own", below).withColumn("place", F.explode(places)).select("doc_id", "text", "place.block", "place.tail")


def edited_fingerprints(
    docs: DataFrame,
    rarest: float = RAREST,
    most_common: float = MOST_COMMON,
    lexicons: int = LEXICONS,
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Fingerprints of all documents and of their edited texts.

    The edited text keeps the first half of a document and continues with the
    opening of the next document in descending ``doc_id`` order (the first
    follows the last), which measures how the fingerprint takes to heavy
    edits.  Columns: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.

    A null text counts as empty.  Texts without informative terms are hashed
    as a whole.  Documents of one id follow each other in the order of their
    texts' hashes; those without an id come last.  An empty table gives an
    empty result, and other columns are ignored.

    The texts are shuffled once, into blocks of neighbouring ids; all later
    steps keep that partitioning.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = band_lexicon(docs, "text", rarest, most_common)
    lexicon = lexicon.unionByName(docs.sparkSession.range(1).select(F.lit(_ANCHOR).cast("long").alias("term")))
    order = Window.partitionBy("block").orderBy("tail", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    texts = _ordered_blocks(docs, block_docs).select(
        "block", "tail", "doc_id", "text", F.row_number().over(order).alias("at"), F.coalesce(F.lead("text").over(order), F.lit("")).alias("next")
    )
    length = F.length("text")
    cut = F.floor(length / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), length - cut), F.substr("next", F.lit(1), cut))
    texts = texts.select("block", "tail", "doc_id", "at", "text", length.cast("long").alias("n_chars"), edited.alias("edited"))
    keys = ["block", "at", "tail", "doc_id", "n_chars", "edited_sha256", "whole", "edited_whole"]
    terms = (
        texts.withColumns({"own_terms": term_hashes(F.col("text")), "edited_terms": term_hashes(F.col("edited"))})
        .select(
            "block", "at", "tail", "doc_id", "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            F.xxhash64(F.sort_array("own_terms")).alias("whole"),
            F.xxhash64(F.sort_array("edited_terms")).alias("edited_whole"),
            F.concat(
                F.array(F.struct(F.lit(_ANCHOR).cast("long").alias("term"), F.lit(False).alias("of_edited"))),
                F.transform("own_terms", lambda t: F.struct(t.alias("term"), F.lit(False).alias("of_edited"))),
                F.transform("edited_terms", lambda t: F.struct(t.alias("term"), F.lit(True).alias("of_edited"))),
            ).alias("terms"),
        )
        # A select of its own: expressions beside an explode would be computed for every term.
        .select(*keys, F.explode("terms").alias("t"))
        .select(*keys, "t.term", "t.of_edited")
        .join(F.broadcast(lexicon), "term")
    )
    kept = F.col("term") != _ANCHOR
    sets = terms.groupBy(*keys).agg(
        F.collect_list(F.when(kept & ~F.col("of_edited"), F.col("term"))).alias("own_terms"),
        F.collect_list(F.when(kept & F.col("of_edited"), F.col("term"))).alias("edited_terms"),
    )
    or_whole = lambda found, whole: F.when(F.size(found) > 0, F.col(found)).otherwise(F.array(whole))
    signed = sets.select(
        "block", "at", "tail", "doc_id", "n_chars", "edited_sha256",
        signature(or_whole("own_terms", "whole"), lexicons).alias("sig"),
        signature(or_whole("edited_terms", "edited_whole"), lexicons).alias("edited_sig"),
    )
    following = F.lead("sig").over(Window.partitionBy("block").orderBy("at"))
    return (
        signed.withColumn("next_sig", F.coalesce(following, F.col("sig")))
        .where(~F.col("tail"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("sig")).alias("fingerprint"),
            as_text(F.col("edited_sig")).alias("edited_fingerprint"),
            likeness(F.col("sig"), F.col("edited_sig")).alias("near_edited"),
            likeness(F.col("sig"), F.col("next_sig")).alias("near_next"),
        )
    )
