"""Account jobs: the changelog decoded, folded into the account table,
followed as a feed, looked up by key, rebuilt at a moment or incrementally.

The account table is the last record per account id by log position
``(_offset, _partition)``; record time plays no part, so a late record with
an older time but a higher offset wins.  A tombstone that wins removes the
account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.changelog import latest_values, merge_state, snapshot, state_with_tombstones
from ledgerline.operators.scans import previous_value
from ledgerline.plans.sql_parts import ACCOUNT_CHANGES, ACCOUNT_TABLE, with_parts
from ledgerline.plans.increments import DAYS, FIRST_DAY, day_increments, increment_filter
from ledgerline.plans.store import served, write_table
from ledgerline.session import ensure_utc, new_run_dir, path_exists
from ledgerline.sources.accounts import account_changes
from ledgerline.sources.encoders import json_key, json_value
from ledgerline.sources.stored import BUCKET, StoredTables, bucket_of

SNAPSHOT_COLUMNS = ["account_id", "account_name", "account_balance", "account_type", "update_ts", "op"]
PAYLOAD = SNAPSHOT_COLUMNS[1:]
LOG_ORDER = ["_offset", "_partition"]
TIME_ORDER = ["_rowtime", "_offset"]


def account_changes_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed account changes, deletes marked; undecodable values left out."""
    ensure_utc(spark)
    return account_changes(spark, tables_dir)


def _changes_for_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account changes for jobs that fold them to the last row per key.

    Copies of a record cannot change such a fold, so they are not removed
    first, which saves a shuffle of the whole changelog.
    """
    ensure_utc(spark)
    return account_changes(spark, tables_dir, distinct=False)


def account_table(changes: DataFrame) -> DataFrame:
    return snapshot(changes, "account_id", LOG_ORDER, PAYLOAD).select(*SNAPSHOT_COLUMNS)


def account_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row of every live account."""
    return account_table(_changes_for_folds(spark, tables_dir))


def table_as_of(changes: DataFrame, moment: str) -> DataFrame:
    before = changes.where(F.col("_rowtime") <= F.to_timestamp(F.lit(moment)))
    return snapshot(before, "account_id", TIME_ORDER, PAYLOAD).select(*SNAPSHOT_COLUMNS)


# Moment at which the account table is reconstructed by account_snapshot_as_of.
AS_OF_MOMENT = "2024-03-07 12:00:00"


def account_snapshot_as_of(spark: SparkSession, tables_dir: str, moment: str = AS_OF_MOMENT) -> DataFrame:
    """The account table as it stood at a record time (latest by time, then offset)."""
    return table_as_of(_changes_for_folds(spark, tables_dir), moment)


def account_latest_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account, each column's last non-NULL value over non-delete changes."""
    changes = _changes_for_folds(spark, tables_dir).where(F.col("account_id").isNotNull() & ~F.col("deleted"))
    return latest_values(changes, ["account_id"], LOG_ORDER, ["account_name", "account_balance", "account_type", "update_ts"])


def balance_per_type(table: DataFrame) -> DataFrame:
    return table.groupBy("account_type").agg(
        F.count(F.lit(1)).alias("account_count"), F.sum("account_balance").alias("balance_total")
    )


def account_balance_total_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live accounts and their total balance per account type."""
    return balance_per_type(account_snapshot(spark, tables_dir))


def snapshot_messages(table: DataFrame) -> DataFrame:
    """Account rows as keyed JSON messages (UPDATE_TS as epoch milliseconds)."""
    fields = {
        "ACCOUNT_NAME": F.col("account_name"),
        "ACCOUNT_BALANCE": F.col("account_balance"),
        "ACCOUNT_TYPE": F.col("account_type"),
        "UPDATE_TS": F.unix_millis("update_ts"),
        "__OP": F.col("op"),
    }
    return table.select("account_id", json_key(F.col("account_id")).alias("msg_key"), json_value(fields).alias("msg_value"))


def account_snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_messages(account_snapshot(spark, tables_dir))


# Target number of records per offset block in ordered scans.
ROWS_PER_BLOCK = 1_000_000


def changes_feed(changes: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Every change of a key's current row, in log order.

    A delete of a key whose previous record is missing or itself a delete
    changes nothing and is not emitted.  Copies of a record may be present
    in ``changes``; they come out once.
    """
    keyed = changes.where(F.col("account_id").isNotNull())
    # Offset blocks (global range) never decrease along (_offset, _partition).
    stats = keyed.agg(F.min("_offset").alias("lo"), F.max("_offset").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats is None or stats["n"] == 0:
        return keyed.select(*SNAPSHOT_COLUMNS, "deleted", "_rowtime", "_partition", "_offset")
    blocks = max(1, -(-stats["n"] // rows_per_block))
    width = max(1, -(-(stats["hi"] - stats["lo"] + 1) // blocks))
    blocked = keyed.withColumn("_blk", F.floor((F.col("_offset") - F.lit(stats["lo"])) / F.lit(width)))
    with_prev = previous_value(blocked, ["account_id"], LOG_ORDER, "deleted", "_prev_deleted", "_blk", drop_copies=True)
    live_before = F.col("_prev_deleted_exists") & ~F.col("_prev_deleted")
    return with_prev.where(~F.col("deleted") | live_before).select(
        *SNAPSHOT_COLUMNS, "deleted", "_rowtime", "_partition", "_offset"
    )


def account_changes_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes_feed(_changes_for_folds(spark, tables_dir))


# Account looked up by account_pull_by_key.
PULL_ACCOUNT = "ACC0000000007"


def account_pull_by_key(spark: SparkSession, tables_dir: str, account_id: str = PULL_ACCOUNT) -> DataFrame:
    """One account's current row, from the stored account table."""
    ensure_utc(spark)
    store = served(spark, "account_snapshot", "account_id", account_snapshot, tables_dir, "account_cdc")
    return store.pull("account_snapshot", "account_id", account_id).select(*SNAPSHOT_COLUMNS)


STATE_COLUMNS = PAYLOAD + ["deleted"] + LOG_ORDER


def live_rows(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).select(*SNAPSHOT_COLUMNS)


# Name of the stored account table that changes are merged into.
ACCOUNTS = "accounts"
# Records before this moment form the first stored account table.
UPSERT_SPLIT = "2024-03-07 00:00:00"


def merge_stored_accounts(store: StoredTables, changes: DataFrame) -> None:
    """Upsert changes into the stored account table, in place.

    Only buckets of changed accounts are written anew; all others keep their
    files.  The table switches to the new state at once, so a merge that fails
    leaves the old one.  It keeps each key's winning position and its
    tombstone: a record that lost to a delete stays lost, and merging the same
    records again changes nothing.
    """
    state = store.state()
    new = state_with_tombstones(changes, "account_id", LOG_ORDER, PAYLOAD).persist()
    bucket = bucket_of(F.col("account_id"))
    touched = [r[0] for r in new.select(bucket).distinct().collect()]
    stored = store.read(ACCOUNTS, touched, state)
    merged = new if stored is None else merge_state(stored, new, "account_id", LOG_ORDER, PAYLOAD)
    version = state["version"] + 1
    written = store.write(ACCOUNTS, version, merged.withColumn(BUCKET, bucket), ["account_id"])
    store.publish(version, {ACCOUNTS: written}, {ACCOUNTS: touched}, {})
    new.unpersist()


def account_snapshot_upsert(spark: SparkSession, tables_dir: str, split: str = UPSERT_SPLIT) -> DataFrame:
    """Store the table of the early records, then merge the later ones into it."""
    changes = _changes_for_folds(spark, tables_dir)
    cut = F.to_timestamp(F.lit(split))
    store = StoredTables(spark, new_run_dir(spark, "account_upsert"))
    merge_stored_accounts(store, changes.where(F.col("_rowtime") < cut))
    merge_stored_accounts(store, changes.where(F.col("_rowtime") >= cut))
    stored = store.read(ACCOUNTS)
    return live_rows(stored)


def account_snapshot_incremental(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, first_day: str = FIRST_DAY, days: int = DAYS
) -> DataFrame:
    """Fold the changelog into the stored table one UTC day at a time.

    Each day's state is written to ``state_dir/day=<n>``, with a marker file
    written last; a rerun with the same ``state_dir`` resumes after the last
    completed day.
    """
    changes = _changes_for_folds(spark, tables_dir).where(F.col("account_id").isNotNull())
    root = state_dir or new_run_dir(spark, "account_incremental")
    cal = day_increments(first_day, days)
    previous = None
    for i in range(days):
        path = f"{root}/day={i}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            batch = changes.where(increment_filter("_rowtime", cal, i))
            if previous is None:
                state = state_with_tombstones(batch, "account_id", LOG_ORDER, PAYLOAD)
            else:
                state = merge_state(spark.read.parquet(previous), batch, "account_id", LOG_ORDER, PAYLOAD)
            write_table(state, path)
        previous = path
    return live_rows(spark.read.parquet(previous))


# Reference SQL (DuckDB) stating what each job returns; see plans.sql_parts.
_SNAPSHOT = "account_id, account_name, account_balance, account_type, update_ts, op"

ACCOUNT_CHANGES_DECODE_SQL = with_parts(
    ACCOUNT_CHANGES,
    select="SELECT account_id, account_name, account_balance, account_type, update_ts, op, deleted, _rowtime, _partition, _offset FROM acc_changes",
)
ACCOUNT_SNAPSHOT_SQL = with_parts(ACCOUNT_CHANGES, ACCOUNT_TABLE, select=f"SELECT {_SNAPSHOT} FROM account_table")
ACCOUNT_SNAPSHOT_AS_OF_SQL = with_parts(
    ACCOUNT_CHANGES,
    select=f"""
SELECT {_SNAPSHOT} FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _rowtime DESC, _offset DESC) AS rn
  FROM acc_changes WHERE account_id IS NOT NULL AND _rowtime <= TIMESTAMPTZ '2024-03-07 12:00:00+00')
WHERE rn = 1 AND NOT deleted""",
)
ACCOUNT_PULL_BY_KEY_SQL = with_parts(
    ACCOUNT_CHANGES, ACCOUNT_TABLE, select=f"SELECT {_SNAPSHOT} FROM account_table WHERE account_id = 'ACC0000000007'"
)
ACCOUNT_LATEST_FIELDS_SQL = with_parts(
    ACCOUNT_CHANGES,
    select="""
SELECT account_id,
       arg_max(account_name, (_offset, _partition)) FILTER (WHERE account_name IS NOT NULL) AS account_name,
       arg_max(account_balance, (_offset, _partition)) FILTER (WHERE account_balance IS NOT NULL) AS account_balance,
       arg_max(account_type, (_offset, _partition)) FILTER (WHERE account_type IS NOT NULL) AS account_type,
       arg_max(update_ts, (_offset, _partition)) FILTER (WHERE update_ts IS NOT NULL) AS update_ts
FROM acc_changes WHERE account_id IS NOT NULL AND NOT deleted GROUP BY account_id""",
)
ACCOUNT_BALANCE_TOTAL_PER_TYPE_SQL = with_parts(
    ACCOUNT_CHANGES,
    ACCOUNT_TABLE,
    select="SELECT account_type, count(*) AS account_count, sum(account_balance) AS balance_total FROM account_table GROUP BY account_type",
)
ACCOUNT_SNAPSHOT_JSON_SQL = with_parts(
    ACCOUNT_CHANGES,
    ACCOUNT_TABLE,
    select="""
SELECT account_id, CAST(to_json(account_id) AS VARCHAR) AS msg_key,
       CAST(json_object('ACCOUNT_NAME', account_name, 'ACCOUNT_BALANCE', account_balance, 'ACCOUNT_TYPE', account_type,
                        'UPDATE_TS', epoch_ms(update_ts), '__OP', op) AS VARCHAR) AS msg_value
FROM account_table""",
)
ACCOUNT_CHANGES_FEED_SQL = with_parts(
    ACCOUNT_CHANGES,
    select="""
SELECT account_id, account_name, account_balance, account_type, update_ts, op, deleted, _rowtime, _partition, _offset
FROM (
  SELECT *, lag(deleted) OVER (PARTITION BY account_id ORDER BY _offset, _partition) AS prev_deleted
  FROM acc_changes WHERE account_id IS NOT NULL)
WHERE NOT deleted OR prev_deleted = false""",
)
# Both rebuilds must end equal to the account table over the whole input.
ACCOUNT_SNAPSHOT_UPSERT_SQL = ACCOUNT_SNAPSHOT_SQL
ACCOUNT_SNAPSHOT_INCREMENTAL_SQL = ACCOUNT_SNAPSHOT_SQL
