"""Streaming jobs over topic folders.

Each job follows one or more topic folders with an explicit schema, from the
earliest file, counts records delivered twice once, and keeps its progress in
a checkpoint, so a stopped job resumes where it left off without losing or
repeating a record.  Windows and joins that use Spark's own state drop records
later than their bound; kept tables (:mod:`ledgerline.streaming.tables`) take
records however late.

The registered jobs below replay the stored dumps: each topic lands chunk by
chunk in arrival order (see :mod:`ledgerline.streaming.landing`), the streaming
query takes in each chunk with ``availableNow``, and its output folder is
returned as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerline.functions.time import format_timestamp
from ledgerline.operators.windows import UTC7, window_labels, windowed_counts
from ledgerline.plans.transactions import LATEST_TXN_VALUES, RECORD_ORDER, reject, stage
from ledgerline.plans.accounts import LOG_ORDER, PAYLOAD
from ledgerline.plans.enrichment import pair
from ledgerline.session import ensure_utc, new_run_dir, path_exists, ship_package
from ledgerline.sources.accounts import decode_accounts
from ledgerline.sources.errors import account_errors, login_errors, transaction_errors
from ledgerline.sources.logins import decode_logins
from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA, distinct_records, stream_records
from ledgerline.sources.encoders import json_value
from ledgerline.sources.transactions import TXN_FIELDS, decode_txn_records, parse_transactions
from ledgerline.streaming.changelog import BATCH, read_changelog, start_changelog
from ledgerline.streaming.landing import replay
from ledgerline.streaming.kept import TABLES, ArrivalEnrichment, Followed
from ledgerline.streaming.stateful import FEED_STATE, change_feed
from ledgerline.streaming.tables import ACCOUNTS, LOGINS, TXN, start_tables

# Records arrive up to about 40 hours late; copies are dropped within this bound.
LATE_BOUND = "48 hours"
# Chunks, and so micro-batches, a stored dump is replayed in.
REPLAY_CHUNKS = 4


def follow(spark: SparkSession, folder: str, schema, late_bound: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A topic folder as a stream of distinct records.

    Without ``late_bound`` no record is ever too late.  Windows, joins and
    sessions give one, since their state has to expire.
    """
    return distinct_records(stream_records(spark, folder, schema, files_per_batch), late_bound)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Stage, reject and error streams ---------------------------------------------


def start_transaction_staging(
    spark: SparkSession, txn_folder: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """One query reading raw transactions once and writing four streams.

    ``out_dir/raw`` gets the distinct raw records with their record columns,
    ``out_dir/stage`` accepted rows and ``out_dir/reject`` Mobile rows, both
    as JSON records with their record columns, and ``out_dir/errors``
    record-level failures.  Each micro-batch overwrites its own batch-id
    folder in each output, so a retried batch is harmless.
    """
    records = follow(spark, txn_folder, RAW_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        decoded = decode_txn_records(batch)
        decoded.write.mode("overwrite").parquet(f"{out_dir}/raw/{BATCH}={batch_id}")
        parsed = parse_transactions(decoded)
        staged = stage(parsed)
        stage_fields = {c.upper(): F.col(c) for c in ["raw_fields"] + TXN_FIELDS}
        staged.select("_partition", "_offset", "_rowtime", json_value(stage_fields).alias("msg_value")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/stage/{BATCH}={batch_id}")
        rejected = reject(parsed)
        reject_fields = {c.upper(): F.col(c) for c in ["raw_fields"] + TXN_FIELDS + ["acc_no_mask"]}
        rejected.select("_partition", "_offset", "_rowtime", json_value(reject_fields).alias("msg_value")).write.mode(
            "overwrite"
        ).parquet(f"{out_dir}/reject/{BATCH}={batch_id}")
        transaction_errors(batch).write.mode("overwrite").parquet(f"{out_dir}/errors/{BATCH}={batch_id}")
        batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Materialized latest-transaction table ---------------------------------------


def latest_txn_updates(staged: DataFrame) -> DataFrame:
    """Update-mode aggregate: per account, each column's last non-NULL value."""
    ordering = F.struct(*[F.col(c) for c in RECORD_ORDER])
    aggs = [
        F.max_by(F.col(src), F.when(F.col(src).isNotNull(), ordering)).alias(dst) for src, dst in LATEST_TXN_VALUES.items()
    ]
    return staged.where(F.col("acc_no").isNotNull()).groupBy("acc_no").agg(*aggs)


def latest_txn_changelog(spark: SparkSession, tables_dir: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """The latest-transaction table written as keyed updates per micro-batch.

    Rows are ``acc_no``, the four ``latest_txn_`` values and ``_batch_id``;
    folding them (last row per key by batch id) gives the current table.
    """
    ensure_utc(spark)
    root = new_run_dir(spark, "latest_txn_changelog")

    def start(folders: dict[str, str]) -> StreamingQuery:
        # A copy of a record changes no latest value, so no record ids are kept as state.
        staged = stage(parse_transactions(decode_txn_records(stream_records(spark, folders[TXN], RAW_SCHEMA))))
        return start_changelog(latest_txn_updates(staged), f"{root}/changelog", f"{root}/checkpoint")

    replay(spark, tables_dir, {TXN: RAW_SCHEMA}, f"{root}/landing", chunks, start)
    return read_changelog(spark, f"{root}/changelog")


# Enrichment in arrival order -------------------------------------------------

ENRICHED = (
    "join_key string, txn_id string, txn_code string, txn_amt double, account_name string, account_type string, account_balance double"
)


def start_enrichment(
    spark: SparkSession,
    acc_folder: str,
    txn_folder: str,
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Live enrichment: JSON records of accepted transactions under ``root/messages/txn_enriched``.

    Each landing interval is taken as a whole: its transactions see the
    interval's own account changes up to their record time, and before those
    the account rows known from earlier intervals.  The same arrivals give the
    same rows, wherever micro-batches are cut and the job is stopped.
    """
    tables = {"txn_enriched": ArrivalEnrichment(), "account_snapshot": TABLES["account_snapshot"]}
    folders = {TXN: txn_folder, ACCOUNTS: acc_folder}
    return start_tables(spark, folders, root, checkpoint, tables, files_per_batch, by_interval=True, available_now=available_now)


def read_enriched(spark: SparkSession, root: str) -> DataFrame:
    """The enriched transactions written under ``root``, with the position of each record."""
    written = spark.read.schema("msg_key string, msg_value string").parquet(f"{root}/messages/txn_enriched")
    at = F.from_json("msg_key", "_PARTITION int, _OFFSET long")
    row = F.from_json("msg_value", ", ".join(f"{name.upper()} {kind}" for name, kind in (f.split() for f in ENRICHED.split(", "))))
    names = [f.split()[0] for f in ENRICHED.split(", ")]
    return written.select(at.alias("at"), row.alias("row")).select(
        *[F.col(f"row.{n.upper()}").alias(n) for n in names], F.col("at._PARTITION").alias("_partition"), F.col("at._OFFSET").alias("_offset")
    )


def txn_enriched_arrival_order(spark: SparkSession, tables_dir: str, chunks: int = REPLAY_CHUNKS, files_per_batch: int | None = None) -> DataFrame:
    """Accepted transactions with the account state as it had arrived when they were processed."""
    ensure_utc(spark)
    root = new_run_dir(spark, "txn_enriched_arrival_order")
    start = lambda folders: start_enrichment(spark, folders[ACCOUNTS], folders[TXN], root, f"{root}/checkpoint", files_per_batch)
    replay(spark, tables_dir, {TXN: RAW_SCHEMA, ACCOUNTS: KEYED_SCHEMA}, f"{root}/landing", chunks, start)
    return read_enriched(spark, root)


# Live sessions ---------------------------------------------------------------


def logins_session_live_changes(spark: SparkSession, tables_dir: str, chunks: int = REPLAY_CHUNKS) -> DataFrame:
    """Live session rows, open sessions included; ``retract`` marks old bounds.

    A session that grows or merges with another comes with a retraction of the
    rows it replaces, in the same ``_batch_id``.
    """
    ensure_utc(spark)
    root = new_run_dir(spark, "logins_session_live_changes")
    tables = {"logins_session": Followed(TABLES["logins_session"], f"{root}/changes")}
    start = lambda folders: start_tables(spark, folders, root, f"{root}/checkpoint", tables)
    replay(spark, tables_dir, {LOGINS: KEYED_SCHEMA}, f"{root}/landing", chunks, start)
    return window_labels(read_changelog(spark, f"{root}/changes"), UTC7)


# Tumbling counts with a grace period -----------------------------------------

GRACE = "1 hour"
# Whether a batch without records follows the last one, to emit windows that its watermark has closed.
CLOSING_BATCH = "spark.sql.streaming.noDataMicroBatches.enabled"


def late_grace_counts(logins: DataFrame) -> DataFrame:
    """Tumbling 30 s counts emitted once a window's grace period has passed."""
    return (
        logins.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.window("_rowtime", "30 seconds").alias("_win"))
        .agg(F.count(F.lit(1)).alias("login_count"))
        .select(
            "user_id",
            "login_count",
            F.col("_win.start").alias("window_start"),
            F.col("_win.end").alias("window_end"),
        )
    )


def logins_tumbling_late_grace(
    spark: SparkSession, tables_dir: str, grace: str = GRACE, chunks: int = REPLAY_CHUNKS
) -> DataFrame:
    """Streaming tumbling login counts; logins more than ``grace`` behind the
    newest record time seen are dropped.  The watermark is set on record time
    and serves both the copy removal and the windows."""
    ensure_utc(spark)
    root = new_run_dir(spark, "logins_tumbling_late_grace")

    remaining = iter(reversed(range(chunks)))

    def start(folders: dict[str, str]) -> StreamingQuery:
        # Only the end of the topic closes windows early; between chunks that would make more logins late.
        spark.conf.set(CLOSING_BATCH, str(next(remaining) == 0).lower())
        logins = decode_logins(follow(spark, folders[LOGINS], KEYED_SCHEMA, late_bound=grace))
        writer = late_grace_counts(logins).writeStream.outputMode("append").format("parquet").option("path", f"{root}/out")
        return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()

    try:
        replay(spark, tables_dir, {LOGINS: KEYED_SCHEMA}, f"{root}/landing", chunks, start)
    finally:
        spark.conf.unset(CLOSING_BATCH)
    return window_labels(spark.read.parquet(f"{root}/out"), UTC7).select(
        "user_id", "login_count", "start_time", "end_time", "window_start", "window_end"
    )


# Decoding with error reporting -----------------------------------------------


def start_decoding(
    spark: SparkSession, folder: str, source: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Decode a keyed topic (``account_cdc`` or ``login_events``) as it arrives.

    Decoded rows go to ``out_dir/decoded`` and record-level failures to
    ``out_dir/errors``; a failure never stops the query.
    """
    decode, errors = {"account_cdc": (decode_accounts, account_errors), "login_events": (decode_logins, login_errors)}[source]
    records = follow(spark, folder, KEYED_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        decode(batch).write.mode("overwrite").parquet(f"{out_dir}/decoded/{BATCH}={batch_id}")
        errors(batch).write.mode("overwrite").parquet(f"{out_dir}/errors/{BATCH}={batch_id}")
        batch.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Pairing account changes with transactions -----------------------------------


def start_pairing(
    spark: SparkSession,
    acc_folder: str,
    txn_folder: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream-stream pairing within 30 s, written as JSON records.

    Both inputs carry the record-time watermark, so join state is dropped
    once a record can no longer pair.  The join key includes a time bucket,
    which spreads a hot account over many state-store partitions.  Outer joins
    are kept tables (:class:`ledgerline.streaming.kept.KeptPairs`): they show
    a record without partner at once and take it back when a partner comes.
    """
    changes = decode_accounts(follow(spark, acc_folder, KEYED_SCHEMA, LATE_BOUND))
    staged = stage(parse_transactions(decode_txn_records(follow(spark, txn_folder, RAW_SCHEMA, LATE_BOUND))))
    pairs = pair(changes, staged)
    fields = {c.upper(): F.col(c) for c in pairs.columns}
    records = pairs.select("acc_partition", "acc_offset", "txn_partition", "txn_offset", json_value(fields).alias("msg_value"))
    writer = (
        records.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Materialized account table and the latest transaction beside it -------------


def account_table_updates(changes: DataFrame) -> DataFrame:
    """Update-mode aggregate: the last record per account by log position."""
    winner = F.max_by(F.struct(*[F.col(c) for c in PAYLOAD + ["deleted"]]), F.struct(*LOG_ORDER)).alias("_w")
    return (
        changes.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(winner)
        .select("account_id", *[F.col(f"_w.{c}").alias(c) for c in PAYLOAD + ["deleted"]])
    )


def start_account_table(
    spark: SparkSession, acc_folder: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the account table as a changelog; a delete is a change with ``deleted``."""
    changes = decode_accounts(follow(spark, acc_folder, KEYED_SCHEMA))
    return start_changelog(account_table_updates(changes), out_dir, checkpoint, available_now)


def latest_beside_account_updates(staged: DataFrame, changes: DataFrame) -> DataFrame:
    """One update-mode aggregate over both changelogs, keyed by account number.

    Spark cannot join two updating streams, so both sides are unioned and
    each side's current value is picked per key with ``max_by`` ordered only
    by that side's rows.  A change on either side updates the key's row.
    """
    txn_order = F.struct(*[F.col(c) for c in RECORD_ORDER])
    acc_order = F.struct("_offset", "_partition")
    t = staged.where(F.col("acc_no").isNotNull()).select(
        F.col("acc_no").alias("_key"),
        F.lit("T").alias("_side"),
        "txn_id",
        "txn_amt",
        "txn_dt",
        txn_order.alias("_tord"),
    )
    a = changes.where(F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("_key"),
        F.lit("A").alias("_side"),
        F.struct("account_name", "account_type", "deleted").alias("_acc"),
        acc_order.alias("_aord"),
    )
    both = t.unionByName(a, allowMissingColumns=True)
    is_t = F.col("_side") == "T"
    latest = lambda c: F.max_by(F.col(c), F.when(is_t & F.col(c).isNotNull(), F.col("_tord")))
    return both.groupBy("_key").agg(
        F.max(is_t).alias("_has_txn"),
        latest("txn_id").alias("latest_txn_id"),
        latest("txn_amt").alias("latest_txn_amt"),
        latest("txn_dt").alias("latest_txn_dt"),
        F.max_by(F.col("_acc"), F.when(~is_t, F.col("_aord"))).alias("_acc"),
    )


def joined_view(folded: DataFrame, how: str = "left") -> DataFrame:
    """Rows of a folded ``latest_beside_account_updates`` changelog for a join type."""
    live = F.col("_acc").isNotNull() & ~F.col("_acc.deleted")
    has_txn = F.coalesce(F.col("_has_txn"), F.lit(False))
    keep = {"left": has_txn, "inner": has_txn & live, "right": live, "full": has_txn | live}[how]
    return folded.where(keep).select(
        "_key",
        F.when(has_txn, F.col("_key")).alias("acc_no"),
        F.when(live, F.col("_key")).alias("account_id"),
        F.when(live, F.col("_acc.account_name")).alias("account_name"),
        F.when(live, F.col("_acc.account_type")).alias("account_type"),
        "latest_txn_id",
        "latest_txn_amt",
        "latest_txn_dt",
    )


def start_latest_beside_account(
    spark: SparkSession, acc_folder: str, txn_folder: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    changes = decode_accounts(follow(spark, acc_folder, KEYED_SCHEMA))
    staged = stage(parse_transactions(decode_txn_records(follow(spark, txn_folder, RAW_SCHEMA))))
    return start_changelog(latest_beside_account_updates(staged, changes), out_dir, checkpoint, available_now)


# Reading from "latest" -------------------------------------------------------


def latest_positions(spark: SparkSession, folder: str, schema, store: str) -> DataFrame:
    """Per topic partition, the first offset a reader started now should take.

    Computed once, at first start, as one past the newest offset already in
    the folder, and stored at ``store``; later starts read the stored
    positions, so a restart continues from saved progress instead of
    skipping to the new end.  One row per topic partition.
    """
    if not path_exists(spark, f"{store}/_SUCCESS"):
        existing = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)
        existing.groupBy("rec_partition").agg((F.max("rec_offset") + 1).alias("start_offset")).write.mode(
            "overwrite"
        ).parquet(store)
    return spark.read.parquet(store)


def _after(stream: DataFrame, starts: DataFrame) -> DataFrame:
    # A partition absent at first start began empty: all its records are new.
    joined = stream.join(F.broadcast(starts), "rec_partition", "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("rec_offset") >= F.col("start_offset"))).drop(
        "start_offset"
    )


def start_pairing_from_latest(
    spark: SparkSession,
    acc_folder: str,
    txn_folder: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """The 30 s pairing over records that arrive after the first start."""
    acc_starts = latest_positions(spark, acc_folder, KEYED_SCHEMA, f"{checkpoint}_positions/account_cdc")
    txn_starts = latest_positions(spark, txn_folder, RAW_SCHEMA, f"{checkpoint}_positions/txn_raw")
    acc = _after(stream_records(spark, acc_folder, KEYED_SCHEMA, None), acc_starts)
    txn = _after(stream_records(spark, txn_folder, RAW_SCHEMA, None), txn_starts)
    changes = decode_accounts(distinct_records(acc, LATE_BOUND))
    staged = stage(parse_transactions(decode_txn_records(distinct_records(txn, LATE_BOUND))))
    pairs = pair(changes, staged)
    writer = (
        pairs.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Windowed login tables --------------------------------------------------------


def start_login_windows(
    spark: SparkSession,
    login_folder: str,
    out_dir: str,
    checkpoint: str,
    slide: str | None = None,
    late_bound: str = LATE_BOUND,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-user 30 s login counts (tumbling, or hopping by ``slide``) as
    a changelog of JSON records.

    Each micro-batch writes the windows it changed; a window's state is
    dropped once the watermark passes its end, after which a login for it is
    too late to count.
    """
    logins = decode_logins(follow(spark, login_folder, KEYED_SCHEMA, late_bound=late_bound))
    counts = windowed_counts(
        logins.where(F.col("user_id").isNotNull()),
        ["user_id"],
        "_rowtime",
        "30 seconds",
        {"login_count": F.lit(1).cast("long")},
        slide,
    )

    def as_messages(batch: DataFrame) -> DataFrame:
        labelled = window_labels(batch, UTC7)
        fields = {c.upper(): F.col(c) for c in ["user_id", "login_count", "start_time", "end_time", "window_start", "window_end"]}
        return labelled.withColumn("msg_value", json_value(fields))

    return start_changelog(counts, out_dir, checkpoint, available_now, prepare=as_messages)


# Following the account table's changes ---------------------------------------------

FEED_OUTPUT = (
    "account_id string, account_name string, account_balance double, account_type string, update_ts timestamp, "
    "op string, deleted boolean, _rowtime timestamp, _partition int, _offset bigint"
)


def start_account_feed(
    spark: SparkSession, acc_folder: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Push query on the account table: every change of a key's current row,
    including deletes of live keys, as records arrive.

    A key's records share a topic partition, so they arrive in offset order;
    the per-key state holds whether its row is live and the last offset
    applied.
    """
    ship_package(spark)
    changes = decode_accounts(follow(spark, acc_folder, KEYED_SCHEMA)).where(F.col("account_id").isNotNull())
    feed = changes.groupBy("account_id").applyInPandasWithState(
        change_feed, FEED_OUTPUT, FEED_STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = (
        feed.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_accepted_monitor(
    spark: SparkSession, txn_folder: str, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Push query following staged transactions, record time as millisecond text."""
    staged = stage(parse_transactions(decode_txn_records(follow(spark, txn_folder, RAW_SCHEMA))))
    rows = staged.select(
        "_partition", "_offset", "txn_id", "acc_no", "txn_amt", "channel", format_timestamp("_rowtime").alias("rowtime_text")
    )
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
