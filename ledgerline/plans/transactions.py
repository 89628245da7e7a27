"""Transaction jobs: decode, parse and route; per-account and per-channel tables.

Staged transactions are the raw messages split once into eight fields, kept
when they pass the accept rule.  The reject stream keeps Mobile rows and adds
a masked account number.  Aggregates below read the staged stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import mask_keep_left
from ledgerline.functions.time import format_timestamp, local_date
from ledgerline.operators.changelog import fold_latest_values, latest_row, latest_values, latest_values_with_order
from ledgerline.operators.routing import accept_rule, fan_out, reject_rule
from ledgerline.operators.windows import UTC7, sessionize, windowed_counts
from ledgerline.plans.sql_parts import LATEST_TXN, TXN_PARSED, local_day_utc7, ts_ms, with_parts
from ledgerline.plans.increments import DAYS, FIRST_DAY, day_increments, increment_filter
from ledgerline.plans.store import write_table
from ledgerline.session import ensure_utc, new_run_dir, path_exists
from ledgerline.sources.encoders import json_value, partition_for
from ledgerline.sources.transactions import TXN_FIELDS, read_txn_records, transactions

STAGED_COLUMNS = ["raw_fields"] + TXN_FIELDS + ["_partition", "_offset", "_rowtime"]
RECORD_ORDER = ["_rowtime", "_partition", "_offset"]
# Account numbers keep this many leading characters in the reject stream.
MASK_KEEP = 4
WINDOW = "30 seconds"
HOP = "10 seconds"
GAP_SECONDS = 30


def txn_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw transaction records with their record columns."""
    ensure_utc(spark)
    return read_txn_records(spark, tables_dir).select("raw_message", "_rowtime", "_partition", "_offset")


def stage(parsed: DataFrame) -> DataFrame:
    return parsed.where(accept_rule()).select(*STAGED_COLUMNS)


def reject(parsed: DataFrame) -> DataFrame:
    cols = ["raw_fields"] + TXN_FIELDS
    return parsed.where(reject_rule()).select(
        *cols, mask_keep_left("acc_no", MASK_KEEP).alias("acc_no_mask"), "_partition", "_offset", "_rowtime"
    )


def txn_accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed transactions that pass the accept rule (the staged stream)."""
    ensure_utc(spark)
    return stage(transactions(spark, tables_dir))


def txn_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile transactions with a masked account number (the reject stream)."""
    ensure_utc(spark)
    return reject(transactions(spark, tables_dir))


def route(parsed: DataFrame) -> DataFrame:
    return fan_out(parsed, {"accepted": accept_rule(), "rejected": reject_rule()}).select(
        "_partition", "_offset", "branch", "txn_id", "channel"
    )


def txn_route_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record once per branch whose rule holds, parsing the input once.

    Copies of a record are dropped on the five output columns."""
    ensure_utc(spark)
    return route(transactions(spark, tables_dir, distinct=False)).distinct()


def stage_messages(staged: DataFrame) -> DataFrame:
    """Staged rows as unkeyed JSON messages with explicit nulls."""
    fields = {name.upper(): F.col(name) for name in ["raw_fields"] + TXN_FIELDS}
    return staged.select(
        "_partition", "_offset", F.lit(None).cast("string").alias("msg_key"), json_value(fields).alias("msg_value")
    )


def txn_stage_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_messages(txn_accepted(spark, tables_dir))


def reject_messages(rejected: DataFrame) -> DataFrame:
    """Reject rows as unkeyed JSON messages with explicit nulls."""
    names = ["raw_fields", "txn_id", "txn_type", "txn_code", "txn_amt", "acc_no", "acc_no_mask", "txn_dt", "channel", "update_ts"]
    fields = {name.upper(): F.col(name) for name in names}
    return rejected.select(
        "_partition", "_offset", F.lit(None).cast("string").alias("msg_key"), json_value(fields).alias("msg_value")
    )


def txn_reject_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reject stream as written to its output topic."""
    return reject_messages(txn_rejected(spark, tables_dir))


def accepted_txn_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with the record time as millisecond text; copies of a
    record are dropped on the seven output columns."""
    return (
        staged_with_copies(spark, tables_dir)
        .select(
            "_partition",
            "_offset",
            "txn_id",
            "acc_no",
            "txn_amt",
            "channel",
            format_timestamp("_rowtime").alias("rowtime_text"),
        )
        .distinct()
    )


def txn_id_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids carried by two or more distinct records."""
    ensure_utc(spark)
    return (
        transactions(spark, tables_dir)
        .where(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("raw_message").alias("message_count"),
            F.min("_rowtime").alias("first_rowtime"),
            F.max("_rowtime").alias("last_rowtime"),
        )
        .where(F.col("record_count") >= 2)
    )


def latest_by_id(staged: DataFrame) -> DataFrame:
    values = TXN_FIELDS[1:] + ["_partition", "_offset", "_rowtime"]
    table = latest_row(staged.where(F.col("txn_id").isNotNull()), ["txn_id"], RECORD_ORDER, values)
    return table.select("txn_id", *TXN_FIELDS[1:], "_partition", "_offset")


def staged_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transactions, copies of a record not yet removed.

    For folds to the last value per key, which copies cannot change, and for
    operators that drop copies inside a shuffle they make anyway.
    """
    ensure_utc(spark)
    return stage(transactions(spark, tables_dir, distinct=False))


def txn_latest_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged transactions upserted by id: the last record's whole row wins."""
    return latest_by_id(staged_with_copies(spark, tables_dir))


def _amount_measures() -> dict:
    return {"txn_count": F.lit(1).cast("long"), "amount_total": F.col("txn_amt")}


def once(rows: DataFrame, *cols: str) -> DataFrame:
    """The given columns, with copies of a record removed.

    Every projection here keeps ``_partition`` and ``_offset``, so distinct
    records never merge, and copies (equal in every column) do.  Dropping
    copies on the few columns a job needs shuffles far less than dropping
    them on whole raw records.
    """
    return rows.select(*cols, "_partition", "_offset").distinct()


def per_account_counts(staged: DataFrame) -> DataFrame:
    rows = once(staged.where(F.col("acc_no").isNotNull()), "acc_no")
    return rows.groupBy("acc_no").agg(F.count(F.lit(1)).alias("txn_count"))


def txn_count_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_account_counts(staged_with_copies(spark, tables_dir))


def per_account_totals(staged: DataFrame) -> DataFrame:
    return (
        once(staged.where(F.col("acc_no").isNotNull()), "acc_no", "txn_amt")
        .groupBy("acc_no")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amt").alias("amount_total"))
    )


def txn_amount_total_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return per_account_totals(staged_with_copies(spark, tables_dir))


def per_channel_totals(staged: DataFrame) -> DataFrame:
    return (
        once(staged, "channel", "txn_amt")
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amt").alias("amount_total"))
    )


def txn_totals_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total per channel text; NULL and empty channels are groups too."""
    return per_channel_totals(staged_with_copies(spark, tables_dir))


def account_windows(staged: DataFrame, slide: str | None) -> DataFrame:
    rows = once(staged.where(F.col("acc_no").isNotNull()), "acc_no", "_rowtime", "txn_amt")
    return windowed_counts(rows, ["acc_no"], "_rowtime", WINDOW, _amount_measures(), slide)


def txn_tumbling_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_windows(staged_with_copies(spark, tables_dir), None)


def txn_hopping_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_windows(staged_with_copies(spark, tables_dir), HOP)


# Accounts with more transactions than this in one hopping window are reported.
VELOCITY_THRESHOLD = 2
# The bank's own settlement account, busy at all times.
SETTLEMENT_ACCOUNT = "ACC0000000007"


def txn_velocity_alerts(spark: SparkSession, tables_dir: str, threshold: int = VELOCITY_THRESHOLD) -> DataFrame:
    """Accounts with more than ``threshold`` accepted transactions in a 30 s window that advances by 10 s."""
    windows = txn_hopping_per_account(spark, tables_dir)
    watched = ~F.col("acc_no").isin(SETTLEMENT_ACCOUNT, "")
    return windows.where((F.col("txn_count") > threshold) & watched).select("acc_no", "window_start", "window_end", "txn_count")


def account_sessions(staged: DataFrame) -> DataFrame:
    """Sessions per account; copies of a record (same partition and offset) count once."""
    rows = staged.where(F.col("acc_no").isNotNull())
    return sessionize(
        rows, ["acc_no"], "_rowtime", GAP_SECONDS, _amount_measures(), distinct_on=["_partition", "_offset"]
    )


def txn_session_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each account's transactions, split by more than 30 s idle."""
    return account_sessions(staged_with_copies(spark, tables_dir))


def daily_channel_totals(staged: DataFrame) -> DataFrame:
    return (
        once(staged, "_rowtime", "channel", "txn_amt")
        .groupBy(local_date("_rowtime", UTC7).alias("day"), "channel")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amt").alias("amount_total"))
    )


def accepted_daily_totals_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local day at UTC+7 and channel: count and total."""
    return daily_channel_totals(staged_with_copies(spark, tables_dir))


LATEST_TXN_VALUES = {"txn_id": "latest_txn_id", "txn_type": "latest_txn_type", "txn_amt": "latest_txn_amt", "txn_dt": "latest_txn_dt"}


def latest_per_account(staged: DataFrame) -> DataFrame:
    """Per account, each column's last non-NULL value by record order."""
    table = latest_values(
        staged.where(F.col("acc_no").isNotNull()), ["acc_no"], RECORD_ORDER, list(LATEST_TXN_VALUES)
    )
    return table.select("acc_no", *[F.col(src).alias(dst) for src, dst in LATEST_TXN_VALUES.items()])


def latest_txn_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_per_account(staged_with_copies(spark, tables_dir))


# The latest-transaction table is spread over this many output partitions.
OUTPUT_PARTITIONS = 3


def latest_txn_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-transaction table with the output partition of each key."""
    table = latest_txn_per_account(spark, tables_dir)
    return table.withColumn("out_partition", partition_for(F.col("acc_no"), OUTPUT_PARTITIONS))


def write_partitioned(table: DataFrame, path: str) -> None:
    """One folder per output partition (``out_partition=0`` to ``2``).

    Range partitioning on (partition, account) keeps many writers busy while
    each writes into one or two folders.
    """
    (
        table.repartitionByRange("out_partition", "acc_no")
        .write.mode("overwrite")
        .partitionBy("out_partition")
        .parquet(path)
    )


# Reference SQL (DuckDB) stating what each job returns; see plans.sql_parts.

_STAGED = "raw_fields, txn_id, txn_type, txn_code, txn_amt, acc_no, txn_dt, channel, update_ts, _partition, _offset, _rowtime"
_MASK = (
    "CASE WHEN acc_no IS NOT NULL THEN substr(acc_no, 1, 4) || regexp_replace(regexp_replace(regexp_replace("
    "regexp_replace(substr(acc_no, 5), '[a-z]', 'x', 'g'), '[A-Z]', 'X', 'g'), '[0-9]', 'n', 'g'), '[^Xxn]', '-', 'g') END"
)

TXN_DECODE_SQL = with_parts(
    TXN_PARSED, select="SELECT raw_message, rec_ts AS _rowtime, rec_partition AS _partition, rec_offset AS _offset FROM txn_records"
)
TXN_ACCEPTED_SQL = with_parts(TXN_PARSED, select=f"SELECT {_STAGED} FROM txn_staged")
TXN_REJECTED_SQL = with_parts(
    TXN_PARSED,
    select=f"""
SELECT raw_fields, txn_id, txn_type, txn_code, txn_amt, acc_no, txn_dt, channel, update_ts,
       {_MASK} AS acc_no_mask, _partition, _offset, _rowtime
FROM txn_parsed WHERE channel = 'Mobile'""",
)
TXN_ROUTE_FAN_OUT_SQL = with_parts(
    TXN_PARSED,
    select="""
SELECT _partition, _offset, 'accepted' AS branch, txn_id, channel FROM txn_staged
UNION ALL
SELECT _partition, _offset, 'rejected' AS branch, txn_id, channel FROM txn_parsed WHERE channel = 'Mobile'""",
)
TXN_STAGE_JSON_SQL = with_parts(
    TXN_PARSED,
    select="""
SELECT _partition, _offset, CAST(NULL AS VARCHAR) AS msg_key,
       CAST(json_object('RAW_FIELDS', raw_fields, 'TXN_ID', txn_id, 'TXN_TYPE', txn_type, 'TXN_CODE', txn_code,
                        'TXN_AMT', txn_amt, 'ACC_NO', acc_no, 'TXN_DT', txn_dt, 'CHANNEL', channel,
                        'UPDATE_TS', update_ts) AS VARCHAR) AS msg_value
FROM txn_staged""",
)
TXN_REJECT_JSON_SQL = with_parts(
    TXN_PARSED,
    select=f"""
SELECT _partition, _offset, CAST(NULL AS VARCHAR) AS msg_key,
       CAST(json_object('RAW_FIELDS', raw_fields, 'TXN_ID', txn_id, 'TXN_TYPE', txn_type, 'TXN_CODE', txn_code,
                        'TXN_AMT', txn_amt, 'ACC_NO', acc_no, 'ACC_NO_MASK', {_MASK}, 'TXN_DT', txn_dt,
                        'CHANNEL', channel, 'UPDATE_TS', update_ts) AS VARCHAR) AS msg_value
FROM txn_parsed WHERE channel = 'Mobile'""",
)
ACCEPTED_TXN_MONITOR_SQL = with_parts(
    TXN_PARSED,
    select="""
SELECT _partition, _offset, txn_id, acc_no, txn_amt, channel,
       strftime(epoch_ms(epoch_ms(_rowtime)), '%Y-%m-%d %H:%M:%S.%g') AS rowtime_text
FROM txn_staged""",
)
TXN_ID_REPEATS_SQL = with_parts(
    TXN_PARSED,
    select="""
SELECT txn_id, count(*) AS record_count, count(DISTINCT raw_message) AS message_count,
       min(_rowtime) AS first_rowtime, max(_rowtime) AS last_rowtime
FROM txn_parsed WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) >= 2""",
)
TXN_LATEST_BY_ID_SQL = with_parts(
    TXN_PARSED,
    select="""
SELECT txn_id, txn_type, txn_code, txn_amt, acc_no, txn_dt, channel, update_ts, _partition, _offset FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY _rowtime DESC, _partition DESC, _offset DESC) AS rn
  FROM txn_staged WHERE txn_id IS NOT NULL) WHERE rn = 1""",
)
TXN_COUNT_PER_ACCOUNT_SQL = with_parts(
    TXN_PARSED, select="SELECT acc_no, count(*) AS txn_count FROM txn_staged WHERE acc_no IS NOT NULL GROUP BY acc_no"
)
TXN_AMOUNT_TOTAL_PER_ACCOUNT_SQL = with_parts(
    TXN_PARSED,
    select="""
SELECT acc_no, count(*) AS txn_count, sum(txn_amt) AS amount_total
FROM txn_staged WHERE acc_no IS NOT NULL GROUP BY acc_no""",
)
TXN_TOTALS_PER_CHANNEL_SQL = with_parts(
    TXN_PARSED,
    select="SELECT channel, count(*) AS txn_count, sum(txn_amt) AS amount_total FROM txn_staged GROUP BY channel",
)
TXN_TUMBLING_PER_ACCOUNT_SQL = with_parts(
    TXN_PARSED,
    select=f"""
SELECT acc_no, {ts_ms('ws')} AS window_start, {ts_ms('ws + 30000')} AS window_end,
       count(*) AS txn_count, sum(txn_amt) AS amount_total
FROM (SELECT *, (epoch_ms(_rowtime) // 30000) * 30000 AS ws FROM txn_staged WHERE acc_no IS NOT NULL)
GROUP BY acc_no, ws""",
)
TXN_HOPPING_PER_ACCOUNT_SQL = with_parts(
    TXN_PARSED,
    select=f"""
SELECT acc_no, {ts_ms('ws')} AS window_start, {ts_ms('ws + 30000')} AS window_end,
       count(*) AS txn_count, sum(txn_amt) AS amount_total
FROM (SELECT *, (epoch_ms(_rowtime) // 10000) * 10000 - k * 10000 AS ws
      FROM txn_staged, (SELECT unnest([0, 1, 2]) AS k) WHERE acc_no IS NOT NULL)
GROUP BY acc_no, ws""",
)
TXN_VELOCITY_ALERTS_SQL = f"""
SELECT acc_no, window_start, window_end, txn_count FROM ({TXN_HOPPING_PER_ACCOUNT_SQL})
WHERE txn_count > {VELOCITY_THRESHOLD} AND acc_no NOT IN ('{SETTLEMENT_ACCOUNT}', '')"""
TXN_SESSION_PER_ACCOUNT_SQL = with_parts(
    TXN_PARSED,
    r"""
gaps AS (
  SELECT acc_no, txn_amt, epoch_us(_rowtime) AS t,
         CASE WHEN epoch_us(_rowtime) - lag(epoch_us(_rowtime)) OVER w <= 30000000 THEN 0 ELSE 1 END AS starts
  FROM txn_staged WHERE acc_no IS NOT NULL
  WINDOW w AS (PARTITION BY acc_no ORDER BY _rowtime)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY acc_no ORDER BY t, starts DESC ROWS UNBOUNDED PRECEDING) AS sid FROM gaps)
""",
    select="""
SELECT acc_no, timezone('UTC', make_timestamp(min(t))) AS window_start, timezone('UTC', make_timestamp(max(t))) AS window_end,
       count(*) AS txn_count, sum(txn_amt) AS amount_total
FROM runs GROUP BY acc_no, sid""",
)
ACCEPTED_DAILY_TOTALS_PER_CHANNEL_SQL = with_parts(
    TXN_PARSED,
    select=f"""
SELECT {local_day_utc7('_rowtime')} AS day, channel, count(*) AS txn_count, sum(txn_amt) AS amount_total
FROM txn_staged GROUP BY ALL""",
)
LATEST_TXN_PER_ACCOUNT_SQL = with_parts(
    TXN_PARSED, LATEST_TXN, select="SELECT acc_no, latest_txn_id, latest_txn_type, latest_txn_amt, latest_txn_dt FROM latest_txn"
)


LATEST_ORDERED = ["txn_id", "txn_type", "txn_amt", "txn_dt"]


def latest_txn_incremental(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, first_day: str = FIRST_DAY, days: int = DAYS
) -> DataFrame:
    """Fold staged transactions into the stored latest-transaction table one
    UTC day at a time.

    The stored table keeps, beside each column's value, the record order it
    came from, so a later increment replaces a value only with a later one.
    A rerun with the same ``state_dir`` resumes after the last stored day.
    """
    staged = staged_with_copies(spark, tables_dir).where(F.col("acc_no").isNotNull())
    root = state_dir or new_run_dir(spark, "latest_txn_incremental")
    cal = day_increments(first_day, days)
    previous = None
    for i in range(days):
        path = f"{root}/day={i}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            part = latest_values_with_order(staged.where(increment_filter("_rowtime", cal, i)), ["acc_no"], RECORD_ORDER, LATEST_ORDERED)
            state = part if previous is None else fold_latest_values(spark.read.parquet(previous), part, ["acc_no"], LATEST_ORDERED)
            write_table(state, path)
        previous = path
    table = spark.read.parquet(previous)
    return table.select("acc_no", *[F.col(src).alias(dst) for src, dst in LATEST_TXN_VALUES.items()])
