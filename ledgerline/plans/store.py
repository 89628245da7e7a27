"""Stored tables that answer pull queries.

A table is built once from its topic and kept in buckets of its key.  As long
as the topic's files stay the same, a pull query reads the buckets of its key
and nothing else; row-group statistics of the sorted key narrow it further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import storage_root
from ledgerline.sources.stored import BUCKET, StoredTables, bucket_of, content_of
from ledgerline.sources.topics import table_path


def served(spark: SparkSession, name: str, key: str, build: Callable[[SparkSession, str], DataFrame], tables_dir: str, topic: str) -> StoredTables:
    """The store that holds the table ``name``, built anew only if its topic has changed since."""
    source = table_path(tables_dir, topic)
    store = StoredTables(spark, f"{storage_root(spark)}/served/{name}-{hashlib.sha256(source.encode()).hexdigest()[:16]}")
    content, state = content_of(spark, source), store.state()
    if state["notes"].get("content") != content:
        version = state["version"] + 1
        written = store.write(name, version, build(spark, tables_dir).withColumn(BUCKET, bucket_of(F.col(key))), [key])
        store.publish(version, {name: written}, {name: None}, {"content": content})
    return store


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
