"""The corpus operators applied to stored tables.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    archives,
    exact_duplicates,
    fingerprints,
    language,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    quality,
    ranked_search,
    scoring,
    spelling_variants,
    token_files,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of half-edited texts, and how alike they are."""
    return fingerprints.edited_fingerprints(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document and whether it is the one kept."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens."""
    pieces = packing.packed_sequences(_table(spark, tables_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: each document's place, length and checksum."""
    docs = _table(spark, tables_dir, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, token_files.token_file_folder(docs)))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of every document."""
    return mixing.mixed(_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web archives of all pages, written and read back: each page's record."""
    records = archives.read_archives(archives.write_archives(_table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of near-duplicate vectors within each label."""
    return near_vectors.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return language.identified(_table(spark, tables_dir, "documents"))


def quality_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a sample weighted towards good text keeps."""
    return quality.selected(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a neural language model and under unigrams."""
    return scoring.scored(_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.ranked(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All frequent words of the documents with the spelling each is a variant of."""
    return spelling_variants.spelling_variants(_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))
