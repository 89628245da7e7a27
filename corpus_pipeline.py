"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that
the stage before it kept.  All but the last return the columns of ``documents``.
``run`` applies them in order and stores the result of each, so that a lost
executor or a failed stage costs one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import language, mixing, near_duplicates, packing, quality
from ledgerline.llm.components import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognisable language: texts without letters and ambiguous ones go."""
    return language.recognised(docs)


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble those labelled as good."""
    return quality.kept_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target shares."""
    return mixing.mixed_copies(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the documents, placed into training sequences."""
    return packing.packed_sequences(docs)


STAGES = [
    ("language", identify_language),
    ("quality", select_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
