"""Tables kept current from topic streams, with their changes as keyed JSON messages.

One streaming query follows any number of topics and keeps any number of
tables.  For every micro-batch each table takes four steps:

1. the new records are summarised per key, before any shuffle of their rows;
2. the summaries are combined with the stored ones of the buckets they touch;
3. rows that readers see differently than before become messages under their
   key; a row that leaves the table becomes a delete (a NULL value);
4. the touched buckets are written anew.

One pointer (see :mod:`ledgerline.sources.stored`) then makes all of it
current at once, together with the positions read.  A batch that is run again
after a stop finds its number there and changes nothing, or else replaces its
own unfinished files.

Records delivered twice count once, however late: a record beyond the newest
position of its topic partition is new; only older ones are looked up among
the positions stored for them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from ledgerline.operators.changelog import latest_row
from ledgerline.plans.transactions import stage
from ledgerline.session import ensure_utc, path_exists
from ledgerline.sources.accounts import decode_accounts
from ledgerline.sources.encoders import json_key, json_value, partition_for
from ledgerline.sources.logins import decode_logins
from ledgerline.sources.stored import BUCKET, StoredTables, bucket_of, day_number
from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA, stream_records
from ledgerline.sources.transactions import decode_txn_records, parse_transactions

TXN, ACCOUNTS, LOGINS = "txn_raw", "account_cdc", "login_events"
RECORD_SCHEMAS = {TXN: RAW_SCHEMA, ACCOUNTS: KEYED_SCHEMA, LOGINS: KEYED_SCHEMA}
RECORD = ["source", "rec_partition", "rec_offset"]
VERSION = "_version"
#: Messages are spread over this many folders by key, like the partitions of a topic.
OUTPUT_PARTITIONS = 3
# Kept rows get as many partitions as their size needs: small batches then run few tasks.
FITTED_CACHE = ("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
# A task writes its output partitions side by side; otherwise it would first sort all its messages in memory.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", str(OUTPUT_PARTITIONS))


class NewRecords:
    """The records of one micro-batch that were not seen before, decoded on demand."""

    def __init__(self, records: DataFrame):
        self.records = records
        #: Changes of the tables updated so far in this batch, as ``before`` and ``after`` rows.
        self.changes_of: dict[str, DataFrame] = {}

    def _of(self, source: str) -> DataFrame:
        return self.records.where(F.col("source") == source)

    @cached_property
    def transactions(self) -> DataFrame:
        """Accepted transactions."""
        return stage(parse_transactions(decode_txn_records(self._of(TXN).withColumnRenamed("msg_value", "raw_message"))))

    @cached_property
    def accounts(self) -> DataFrame:
        """Account changes with a readable id."""
        return decode_accounts(self._of(ACCOUNTS)).where(F.col("account_id").isNotNull())

    @cached_property
    def logins(self) -> DataFrame:
        """Logins with a readable user id."""
        return decode_logins(self._of(LOGINS)).where(F.col("user_id").isNotNull())


@dataclass
class Update:
    """What one micro-batch does to a table: its new files, if it is stored, the buckets these replace, and the changed rows."""

    written: dict | None
    replaced: list[int]
    changes: DataFrame


@dataclass(frozen=True)
class KeptTable:
    """A table with one row per key.

    ``summary`` gives, per key, the state columns of the new records.
    ``combine`` says how several states of a key become one, so that the order
    of batches does not matter.  ``row`` derives what readers see from the
    state, while ``shown`` holds.  These three are SQL expressions by column.
    A table whose keys end with a time names it in ``time``: old days then
    keep their files.
    """

    keys: list[str]
    summary: Callable[[NewRecords], DataFrame]
    combine: dict[str, str]
    row: dict[str, str]
    shown: str = "true"
    time: str | None = None

    def _visible(self) -> Column:
        """The row that readers see, as a struct; NULL while the key has none."""
        return F.when(F.expr(self.shown), F.struct(*self.keys, *[F.expr(c).alias(n) for n, c in self.row.items()]))

    def update(self, store: StoredTables, name: str, version: int, state: dict, new: NewRecords) -> Update:
        day = day_number(F.col(self.time)) if self.time else None
        summary = self.summary(new).withColumn(BUCKET, bucket_of(F.col(self.keys[0]), day)).persist()
        buckets = [r[0] for r in summary.select(BUCKET).distinct().collect()]
        visible = self._visible()
        ours = [*self.keys, BUCKET, *self.combine]
        fresh = summary.select(*ours, F.lit(True).alias("_new"))
        before = store.read(name, buckets, state)
        if before is None:
            both = fresh.withColumn("_before", F.lit(None).cast(fresh.select(visible).schema[0].dataType))
        else:
            before = before.withColumn(BUCKET, bucket_of(F.col(self.keys[0]), day))
            both = before.select(*ours, F.lit(False).alias("_new"), visible.alias("_before")).unionByName(fresh, allowMissingColumns=True)
        merged = both.groupBy(*self.keys, BUCKET).agg(
            *[F.expr(c).alias(n) for n, c in self.combine.items()], F.max("_new").alias("_new"), F.first("_before", ignorenulls=True).alias("_before")
        )
        changed = F.col("_new") & ~F.equal_null("_before", visible)
        rows = merged.withColumn("_changed", changed).withColumn("_before", F.when(F.col("_changed"), F.col("_before"))).drop("_new")
        written = store.write(name, version, rows, self.keys)
        summary.unpersist()
        found = store.read(name, None, {"tables": {name: written}})
        return Update(written, buckets, found.where("_changed").select(*self.keys, F.col("_before").alias("before"), visible.alias("after")))

    def rows(self, store: StoredTables, name: str, stored: DataFrame | None = None) -> DataFrame | None:
        """The table as readers see it, or those of its rows given in ``stored``."""
        stored = store.read(name) if stored is None else stored
        return stored if stored is None else stored.where(self.shown).select(*self.keys, *[F.expr(c).alias(n) for n, c in self.row.items()])


# Following topics --------------------------------------------------------------


def follow_topics(spark: SparkSession, folders: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """Several topic folders as one stream of records that name their ``source`` and landing ``interval``."""
    stream = None
    for source, folder in folders.items():
        records = stream_records(spark, folder, RECORD_SCHEMAS[source], files_per_batch)
        value = "raw_message" if source == TXN else "msg_value"
        one = records.select(
            F.lit(source).alias("source"),
            "rec_partition",
            "rec_offset",
            "rec_ts",
            (F.lit(None).cast("string") if source == TXN else F.col("msg_key")).alias("msg_key"),
            F.col(value).alias("msg_value"),
            F.regexp_extract("_metadata.file_path", r"chunk=(\d+)/", 1).try_cast("int").alias("interval"),
        )
        stream = one if stream is None else stream.unionByName(one)
    return stream


def unseen(batch: DataFrame, seen_folder: str, version: int, marks: dict) -> tuple[DataFrame, dict]:
    """The distinct records of ``batch`` that no earlier version has taken, and the new positions.

    ``marks`` has the newest offset of each topic partition.  The stored
    positions are read only for the range of those that lie behind it.
    """
    spark = batch.sparkSession
    known = spark.createDataFrame([(s, int(p), o) for s, parts in marks.items() for p, o in parts.items()], "source string, rec_partition int, _mark long")
    placed = batch.drop("interval").distinct().join(F.broadcast(known), ["source", "rec_partition"], "left")
    behind = F.coalesce(F.col("rec_offset") <= F.col("_mark"), F.lit(False))
    stats = placed.groupBy("source", "rec_partition").agg(
        F.max("rec_offset").alias("high"), F.min(F.when(behind, F.col("rec_offset"))).alias("low"), F.max(F.when(behind, F.col("rec_offset"))).alias("top")
    )
    stats = stats.collect()
    marks = {s: dict(parts) for s, parts in marks.items()}
    for r in stats:
        parts = marks.setdefault(r.source, {})
        parts[str(r.rec_partition)] = max(r.high, parts.get(str(r.rec_partition), r.high))
    late = [r for r in stats if r.low is not None]
    if late and path_exists(spark, seen_folder):
        ranges = F.lit(False)
        for r in late:  # one for each topic partition
            ranges |= (F.col("source") == r.source) & (F.col("rec_partition") == r.rec_partition) & F.col("rec_offset").between(r.low, r.top)
        seen = spark.read.schema(f"source string, rec_partition int, rec_offset long, {VERSION} int").parquet(seen_folder)
        placed = placed.join(seen.where(ranges & (F.col(VERSION) < version)).select(*RECORD), RECORD, "left_anti")
    return placed.drop("_mark"), marks


def messages(changes: DataFrame, keys: list[str]) -> DataFrame:
    """``before`` and ``after`` rows as keyed JSON messages; a row that is gone has a NULL value.

    A single key column is written as a JSON string, several as an object;
    instants are epoch milliseconds.  All changes of a key go to one of
    ``OUTPUT_PARTITIONS`` partitions.
    """
    wire = lambda f, c: F.unix_millis(c) if isinstance(f.dataType, TimestampType) else c
    key = json_key(F.col(keys[0])) if len(keys) == 1 else json_value({k.upper(): wire(changes.schema[k], F.col(k)) for k in keys})
    value = {f.name.upper(): wire(f, F.col(f"after.{f.name}")) for f in changes.schema["after"].dataType}
    return changes.select(
        key.alias("msg_key"),
        F.when(F.col("after").isNotNull(), json_value(value)).alias("msg_value"),
        partition_for(F.col(keys[0]) if len(keys) == 1 else key, OUTPUT_PARTITIONS).alias("out_partition"),
    )


def write_messages(changes: DataFrame, keys: list[str], folder: str) -> None:
    """Write :func:`messages` to ``folder``, one sub-folder for each output partition."""
    changes.sparkSession.conf.set(*OPEN_FILES)
    messages(changes, keys).write.mode("overwrite").partitionBy("out_partition").parquet(folder)


def read_messages(spark: SparkSession, root: str, name: str, row: str) -> DataFrame:
    """The table that the messages written for ``name`` describe; ``row`` is its schema.

    A message replaces earlier ones under its key, and a NULL value deletes it.
    """
    written = spark.read.schema(f"msg_key string, msg_value string, {VERSION} int").parquet(f"{root}/messages/{name}")
    last = latest_row(written, ["msg_key"], [VERSION], ["msg_value"]).where("msg_value is not null")
    fields = spark.createDataFrame([], row).schema
    wire = ", ".join(f"{f.name.upper()} {'long' if isinstance(f.dataType, TimestampType) else f.dataType.simpleString()}" for f in fields)
    parsed = last.select(F.from_json("msg_value", wire).alias("v"))
    value = lambda f: F.timestamp_millis(F.col(f"v.{f.name.upper()}")) if isinstance(f.dataType, TimestampType) else F.col(f"v.{f.name.upper()}")
    return parsed.select(*[value(f).alias(f.name) for f in fields])


def keeper(root: str, tables: dict, by_interval: bool = False) -> Callable[[DataFrame, int], None]:
    """The function that brings ``tables`` up to date with a micro-batch.

    Tables are updated in the order given; each sees the changes of those
    before it.  With ``by_interval`` records are taken one landing interval
    after the other, so results do not depend on where batches are cut.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        store = StoredTables(batch.sparkSession, root)
        notes = store.state()["notes"]
        done = notes["batch"] if notes else -1
        if batch_id < done or (batch_id == done and notes["whole"]):
            return
        batch.sparkSession.conf.set(*FITTED_CACHE)
        batch = batch.persist()
        after = notes["interval"] if batch_id == done else None
        steps = [None]
        if by_interval:
            steps = sorted(r[0] for r in batch.select(F.coalesce("interval", F.lit(-1))).distinct().collect())
            steps = [s for s in steps if after is None or s > after] or [None]
        for step in steps:
            part = batch if step is None else batch.where(F.coalesce("interval", F.lit(-1)) == step)
            state = store.state()
            version = state["version"] + 1
            records, marks = unseen(part, f"{root}/seen", version, state["notes"].get("marks", {}))
            records = records.persist()
            records.select(*RECORD).write.mode("overwrite").parquet(f"{root}/seen/{VERSION}={version}")
            new, updates = NewRecords(records), {}
            for name, table in tables.items():
                updates[name] = table.update(store, name, version, state, new)
                new.changes_of[name] = updates[name].changes
                write_messages(updates[name].changes, table.keys, f"{root}/messages/{name}/{VERSION}={version}")
            position = {"batch": batch_id, "interval": step, "whole": step == steps[-1], "marks": marks}
            stored = {n: u for n, u in updates.items() if u.written}
            store.publish(version, {n: u.written for n, u in stored.items()}, {n: u.replaced for n, u in stored.items()}, position)
            records.unpersist()
        batch.unpersist()

    return apply


def start_tables(
    spark: SparkSession,
    folders: dict[str, str],
    root: str,
    checkpoint: str,
    tables: dict,
    files_per_batch: int | None = None,
    by_interval: bool = False,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``tables`` under ``root`` from the topic folders, from their earliest records.

    Messages go to ``root/messages/<table>``; :meth:`KeptTable.rows` reads a
    table back.  After a stop, a start with the same folders goes on.
    """
    ensure_utc(spark)
    writer = follow_topics(spark, folders, files_per_batch).writeStream.foreachBatch(keeper(root, tables, by_interval))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
