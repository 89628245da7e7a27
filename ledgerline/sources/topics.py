"""Topic dumps as DataFrames.

A topic dump has one row per delivered record: ``rec_partition``,
``rec_offset`` and ``rec_ts`` (record time), plus the message.  An
at-least-once connector can land a record twice; such copies are equal in
every column, so a record is identified by ``(rec_partition, rec_offset)``.
A producer retry is a *new* record at a new offset and is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ledgerline.session import path_exists
from ledgerline.sources.encoders import partition_for

_RECORD = [
    StructField("rec_partition", IntegerType(), False),
    StructField("rec_offset", LongType(), False),
    StructField("rec_ts", TimestampType(), False),
]

# Unkeyed topic whose value is one raw string.
RAW_SCHEMA = StructType(_RECORD + [StructField("raw_message", StringType(), True)])

# Keyed topic with a JSON key and a JSON value (NULL value = tombstone).
KEYED_SCHEMA = StructType(
    _RECORD
    + [
        StructField("msg_key", StringType(), True),
        StructField("msg_value", StringType(), True),
    ]
)

RECORD_ID = ["rec_partition", "rec_offset"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored topic dump with an explicit schema (never inferred)."""
    return spark.read.schema(schema).parquet(path)


def stream_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow a folder of topic-dump files as a stream, from the earliest file."""
    # Landed topics may nest files in sub-folders; none of them are partitions.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_records(records: DataFrame, late_bound: str | None = None) -> DataFrame:
    """Drop records delivered twice.

    Copies of a record are equal in every column, so in batch a ``distinct``
    over the record's columns removes them: a hash aggregate with an empty
    buffer, partially applied before its one shuffle.  (Deduplicating on the
    id alone plans a sort-based aggregate that keeps ``first`` of each text
    column.)  Stream: the ids seen are kept as state, so that a record counts
    however late it comes.  With ``late_bound`` they expire on a watermark, and
    records later than that are lost.
    """
    if records.isStreaming and late_bound is None:
        return records.dropDuplicates(RECORD_ID)
    if records.isStreaming:
        return records.withWatermark("rec_ts", late_bound).dropDuplicatesWithinWatermark(RECORD_ID)
    return records.distinct()


def record_columns(records: DataFrame) -> list:
    """The record-time, partition and offset columns under their output names."""
    return [
        F.col("rec_ts").alias("_rowtime"),
        F.col("rec_partition").alias("_partition"),
        F.col("rec_offset").alias("_offset"),
    ]


def start_offsets(records: DataFrame, start: str) -> DataFrame:
    """Per partition, the first offset whose record time is at or after ``start``.

    This is where a reader positioned at "latest" at moment ``start`` begins:
    one row per topic partition, so the result is as small as the topic's
    partition count.
    """
    return (
        records.where(F.col("rec_ts") >= F.to_timestamp(F.lit(start)))
        .groupBy("rec_partition")
        .agg(F.min("rec_offset").alias("start_offset"))
    )


def read_from(records: DataFrame, start: str) -> DataFrame:
    """Keep records at or after each partition's start offset for ``start``.

    Later-arriving records with older record times are kept; records before
    the start offset are not.  The join side has one row per partition.
    """
    starts = start_offsets(records, start)
    return (
        records.join(F.broadcast(starts), "rec_partition")
        .where(F.col("rec_offset") >= F.col("start_offset"))
        .drop("start_offset")
    )


def append_records(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    schema: StructType,
    partitions: int,
    key: str | None = None,
    order: str = "rec_ts",
) -> DataFrame:
    """Append rows to a stored topic as new records, and return them.

    Rows carry the message columns and ``rec_ts``.  A keyed row goes to the
    partition its key hashes to, so all records of a key share a partition;
    unkeyed rows are spread by a hash of the whole row.  Offsets continue
    after the newest stored offset of each partition, in ``order`` within the
    appended rows; identical rows are all appended.  The numbering window
    covers only the rows being appended.
    """
    target = partition_for(F.col(key), partitions) if key else F.pmod(F.xxhash64(*rows.columns), F.lit(partitions)).cast("int")
    placed = rows.withColumn("rec_partition", target)
    if path_exists(spark, folder):
        stored = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        last = stored.groupBy("rec_partition").agg(F.max("rec_offset").alias("_last"))
    else:
        last = spark.createDataFrame([], "rec_partition int, _last bigint")
    numbered = placed.withColumn(
        "_n", F.row_number().over(Window.partitionBy("rec_partition").orderBy(F.col(order), *[F.col(c) for c in rows.columns]))
    )
    records = (
        numbered.join(F.broadcast(last), "rec_partition", "left")
        .withColumn("rec_offset", F.coalesce(F.col("_last"), F.lit(-1)) + F.col("_n"))
        .select(*[f.name for f in schema.fields])
    )
    records.write.mode("append").parquet(folder)
    return records
