"""A lasting archive of the raw topics, for the time after their records expire.

Each record is kept once, with all columns as landed, in files laid out by
topic and UTC day of the record time.  A run adds what is new and keeps what
the topic no longer holds.  It compares the written files with the topic,
record by record, before they become current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.changelog import union_all
from ledgerline.session import ensure_utc, new_run_dir
from ledgerline.sources.stored import BUCKET, StoredTables, day_number
from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA, RECORD_ID, read_records, table_path

TOPICS = {"txn_raw": RAW_SCHEMA, "account_cdc": KEYED_SCHEMA, "login_events": KEYED_SCHEMA}
MANIFEST = "manifest"


def _added(store: StoredTables, state: dict, version: int, source: str, landed: DataFrame) -> tuple[dict, list[int] | None]:
    """Write the days that gain records; returns what was written and the days it replaces."""
    landed = landed.withColumn(BUCKET, day_number(F.col("rec_ts")))
    archived = store.read(source, None, state)
    if archived is None:
        return store.write(source, version, landed.distinct(), RECORD_ID), None
    new = landed.select(*RECORD_ID, BUCKET).join(archived.select(*RECORD_ID), RECORD_ID, "left_anti")
    days = [row[0] for row in new.select(BUCKET).distinct().collect()]
    if not days:
        return {"schema": state["tables"][source]["schema"], "buckets": {}}, []
    kept = store.read(source, days, state).withColumn(BUCKET, day_number(F.col("rec_ts")))
    return store.write(source, version, landed.where(F.col(BUCKET).isin(days)).unionByName(kept).distinct(), RECORD_ID), days


def compared(source: str, landed: DataFrame, archived: DataFrame) -> DataFrame:
    """The manifest of one topic, with ``faults``: records missing, doubled or altered in the archive."""
    # Hashes pass over NULLs, so their places are hashed too.
    content = F.xxhash64(*landed.columns, *[F.col(c).isNull() for c in landed.columns]).alias("content")
    sides = [
        side.select(*RECORD_ID, F.to_date("rec_ts").alias("day"), content, F.lit(int(side is landed)).alias("landed"), F.lit(int(side is archived)).alias("archived"))
        for side in (landed, archived)
    ]
    records = union_all(sides).groupBy(*RECORD_ID).agg(
        F.min("day").alias("day"), F.sum("landed").alias("landed"), F.sum("archived").alias("archived"),
        (F.min("content") != F.max("content")).alias("altered"),
    )
    return records.groupBy(F.lit(source).alias("source"), "day", F.col("rec_partition").alias("_partition")).agg(
        F.sum("landed").alias("landed_count"),
        F.sum("archived").alias("record_count"),
        F.min("rec_offset").alias("first_offset"),
        F.max("rec_offset").alias("last_offset"),
        F.count_if((F.col("archived") != 1) | F.col("altered")).alias("faults"),
    )


def archive_topics(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Add the records of all three topics to the archive under ``root`` and return its manifest.

    If a record is missing or altered in the new files, the run ends with an
    error and the archive stays as it was.
    """
    ensure_utc(spark)
    store = StoredTables(spark, root)
    state = store.state()
    version = state["version"] + 1
    written, replaced, manifests = {}, {}, []
    for source, schema in TOPICS.items():
        landed = read_records(spark, table_path(source_dir, source), schema)
        written[source], replaced[source] = _added(store, state, version, source, landed)
        before = state["tables"].get(source, {"buckets": {}})["buckets"]
        whole = written[source] | {"buckets": before | written[source]["buckets"]}
        manifests.append(compared(source, landed, store.read(source, None, {"tables": {source: whole}})))
    written[MANIFEST], replaced[MANIFEST] = store.write(MANIFEST, version, union_all(manifests).withColumn(BUCKET, F.lit(0)), ["source", "day"]), None
    checked = store.read(MANIFEST, None, {"tables": {MANIFEST: written[MANIFEST]}})
    faulty = checked.where(F.col("faults") > 0).first()
    if faulty:
        raise RuntimeError(f"the archive differs from the topic: {faulty.asDict()}")
    store.publish(version, written, replaced, state["notes"])
    return checked.drop("faults")


def archived_topic(spark: SparkSession, root: str, source: str) -> DataFrame:
    """All archived records of a topic, with the columns and values that they landed with."""
    rows = StoredTables(spark, root).read(source)
    return spark.createDataFrame([], StructType(TOPICS[source].fields)) if rows is None else rows


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new archive of the three topics, and its manifest per topic, day and partition."""
    return archive_topics(spark, tables_dir, new_run_dir(spark, "topic_archive"))


# Reference SQL (DuckDB) stating what the job returns; see plans.sql_parts.

TOPIC_ARCHIVE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, CAST(timezone('UTC', rec_ts) AS DATE) AS day, rec_partition AS _partition, count(*) AS landed_count,
       count(DISTINCT rec_offset) AS record_count, min(rec_offset) AS first_offset, max(rec_offset) AS last_offset
FROM {source} GROUP BY ALL"""
    for source in TOPICS
)
