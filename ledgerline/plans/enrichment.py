"""Jobs that join transactions with accounts.

* Pairing (stream-stream): account changes and staged transactions on the
  same account whose record times are at most 30 s apart.
* Enrichment (stream-table): each transaction with the account row current
  at its record time; later account changes never alter it.
* Latest transaction beside the account (table-table): both tables after
  the whole input, joined on the account number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import as_of_join, interval_join, table_join
from ledgerline.plans.accounts import account_table
from ledgerline.sources.accounts import account_changes
from ledgerline.plans.sql_parts import ACCOUNT_CHANGES, ACCOUNT_TABLE, LATEST_TXN, TXN_PARSED, with_parts
from ledgerline.plans.transactions import latest_per_account, stage, staged_with_copies
from ledgerline.session import ensure_utc
from ledgerline.sources.accounts import decode_accounts
from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA, read_from, read_records, table_path
from ledgerline.sources.transactions import decode_txn_records, parse_transactions, transactions

PAIR_WITHIN_SECONDS = 30
PAIR_COLUMNS = [
    "account_id",
    "account_name",
    "account_balance",
    "account_type",
    "txn_id",
    "txn_code",
    "txn_amt",
    "txn_type",
    "trans_ts",
    "account_ts",
    "acc_partition",
    "acc_offset",
    "txn_partition",
    "txn_offset",
]


def _account_side(changes: DataFrame) -> DataFrame:
    return changes.where(~F.col("deleted") & F.col("account_id").isNotNull()).select(
        "account_id",
        "account_name",
        "account_balance",
        "account_type",
        F.col("update_ts").alias("account_ts"),
        F.col("_rowtime").alias("acc_rowtime"),
        F.col("_partition").alias("acc_partition"),
        F.col("_offset").alias("acc_offset"),
    )


def _txn_side(staged: DataFrame) -> DataFrame:
    return staged.select(
        "acc_no",
        "txn_id",
        "txn_code",
        "txn_amt",
        "txn_type",
        F.col("update_ts").alias("trans_ts"),
        F.col("_rowtime").alias("txn_rowtime"),
        F.col("_partition").alias("txn_partition"),
        F.col("_offset").alias("txn_offset"),
    )


def pair(changes: DataFrame, staged: DataFrame, how: str = "inner", drop_copies: bool = False) -> DataFrame:
    """Account records and transactions within 30 s; ``drop_copies`` when the
    inputs still hold copies of records delivered twice."""
    joined = interval_join(
        _account_side(changes),
        _txn_side(staged),
        "account_id",
        "acc_no",
        "acc_rowtime",
        "txn_rowtime",
        PAIR_WITHIN_SECONDS,
        how,
        drop_copies=drop_copies,
    )
    return joined.select(*PAIR_COLUMNS)


def account_txn_correlated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account change with each transaction of the account within 30 s."""
    return pair(*_inputs_with_copies(spark, tables_dir), drop_copies=True)


def account_txn_stream_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair(*_inputs_with_copies(spark, tables_dir), how="left", drop_copies=True)


def account_txn_stream_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair(*_inputs_with_copies(spark, tables_dir), how="right", drop_copies=True)


def account_txn_stream_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair(*_inputs_with_copies(spark, tables_dir), how="full", drop_copies=True)


# A reader started at this moment sees only records from then on.
START_MOMENT = "2024-03-08 00:00:00"


def account_txn_correlated_from_latest(spark: SparkSession, tables_dir: str, start: str = START_MOMENT) -> DataFrame:
    """The 30 s pairing over records at or after each partition's start offset."""
    ensure_utc(spark)
    txn_raw = read_records(spark, table_path(tables_dir, "txn_raw"), RAW_SCHEMA)
    acc_raw = read_records(spark, table_path(tables_dir, "account_cdc"), KEYED_SCHEMA)
    staged = stage(parse_transactions(decode_txn_records(read_from(txn_raw, start))))
    changes = decode_accounts(read_from(acc_raw, start))
    return pair(changes, staged, drop_copies=True)


ENRICHED_COLUMNS = [
    "join_key",
    "txn_id",
    "txn_code",
    "txn_amt",
    "account_name",
    "account_type",
    "account_balance",
    "_partition",
    "_offset",
]


def _inputs_with_copies(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both inputs with copies of a record kept, for joins that drop or ignore them."""
    ensure_utc(spark)
    return account_changes(spark, tables_dir, distinct=False), staged_with_copies(spark, tables_dir)


def enrich(changes: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows with ``_match`` (the current account record or NULL) and
    ``_key_known`` (whether the account number has any record at all).

    Copies of a transaction record come out once; copies of account records
    cannot change which row is current."""
    return as_of_join(
        staged.select("txn_id", "txn_code", "txn_amt", "acc_no", "_partition", "_offset", "_rowtime"),
        changes,
        "acc_no",
        "account_id",
        "_rowtime",
        "_rowtime",
        "_offset",
        ["account_id", "account_name", "account_type", "account_balance", "deleted"],
        distinct_on=["_partition", "_offset"],
    )


def enriched_rows(matched: DataFrame) -> DataFrame:
    live = F.col("_match").isNotNull() & ~F.col("_match.deleted")
    pick = lambda c: F.when(live, F.col(f"_match.{c}"))
    return matched.select(
        pick("account_id").alias("join_key"),
        "txn_id",
        "txn_code",
        "txn_amt",
        pick("account_name").alias("account_name"),
        pick("account_type").alias("account_type"),
        pick("account_balance").alias("account_balance"),
        "_partition",
        "_offset",
    )


def txn_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged transaction with the account row current at its time."""
    return enriched_rows(enrich(*_inputs_with_copies(spark, tables_dir)))


def txn_enriched_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only transactions that find a live account at their time."""
    return txn_enriched(spark, tables_dir).where(F.col("join_key").isNotNull())


def txn_account_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions without a live account at their time, and why."""
    matched = enrich(*_inputs_with_copies(spark, tables_dir))
    reason = (
        F.when(F.col("acc_no").isNull(), "no_account")
        .when(~F.col("_key_known"), "unknown")
        .when(F.col("_match").isNull(), "not_yet")
        .when(F.col("_match.deleted"), "deleted")
    )
    return (
        matched.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("_partition", "_offset", "txn_id", "acc_no", "reason")
    )


LATEST_JOIN_COLUMNS = ["acc_no", "account_id", "account_name", "account_type", "latest_txn_id", "latest_txn_amt", "latest_txn_dt"]


def latest_beside_account(changes: DataFrame, staged: DataFrame, how: str) -> DataFrame:
    latest = latest_per_account(staged).select("acc_no", "latest_txn_id", "latest_txn_amt", "latest_txn_dt")
    accounts = account_table(changes).select("account_id", "account_name", "account_type")
    return table_join(latest, accounts, "acc_no", "account_id", how)


def account_latest_txn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account number's latest transaction beside its current account row."""
    changes, staged = _inputs_with_copies(spark, tables_dir)
    return latest_beside_account(changes, staged, "left").select(*LATEST_JOIN_COLUMNS)


def _keyed(how: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        changes, staged = _inputs_with_copies(spark, tables_dir)
        return latest_beside_account(changes, staged, how).select("_key", *LATEST_JOIN_COLUMNS)

    job.__name__ = f"account_latest_txn_{how}"
    job.__doc__ = f"The latest-transaction table and the account table, {how} join, keyed by ``_key``."
    return job


account_latest_txn_inner = _keyed("inner")
account_latest_txn_right = _keyed("right")
account_latest_txn_full = _keyed("full")


def account_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per live account: its row, transaction count and total, latest id."""
    changes, _ = _inputs_with_copies(spark, tables_dir)
    keyed = stage(transactions(spark, tables_dir)).where(F.col("acc_no").isNotNull())
    activity = keyed.groupBy("acc_no").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("txn_amt").alias("txn_amount_total"),
        F.max_by("txn_id", F.when(F.col("txn_id").isNotNull(), F.struct("_rowtime", "_partition", "_offset"))).alias(
            "latest_txn_id"
        ),
    )
    accounts = account_table(changes)
    return accounts.join(activity, F.col("account_id") == F.col("acc_no"), "left").select(
        "account_id",
        "account_name",
        "account_type",
        "account_balance",
        F.coalesce(F.col("txn_count"), F.lit(0)).alias("txn_count"),
        "txn_amount_total",
        "latest_txn_id",
    )


# Reference SQL (DuckDB) stating what each job returns; see plans.sql_parts.
_PAIR_SIDES = r"""
acc_side AS (
  SELECT account_id, account_name, account_balance, account_type, update_ts AS account_ts,
         _rowtime AS acc_rowtime, _partition AS acc_partition, _offset AS acc_offset
  FROM acc_changes WHERE NOT deleted AND account_id IS NOT NULL),
txn_side AS (
  SELECT acc_no, txn_id, txn_code, txn_amt, txn_type, update_ts AS trans_ts,
         _rowtime AS txn_rowtime, _partition AS txn_partition, _offset AS txn_offset
  FROM txn_staged)
"""
_PAIR_SELECT = """
SELECT account_id, account_name, account_balance, account_type, txn_id, txn_code, txn_amt, txn_type,
       trans_ts, account_ts, acc_partition, acc_offset, txn_partition, txn_offset
FROM acc_side a {how} JOIN txn_side t
  ON a.account_id = t.acc_no AND abs(epoch_ms(t.txn_rowtime) - epoch_ms(a.acc_rowtime)) <= 30000"""

ACCOUNT_TXN_CORRELATED_SQL = with_parts(TXN_PARSED, ACCOUNT_CHANGES, _PAIR_SIDES, select=_PAIR_SELECT.format(how="INNER"))
ACCOUNT_TXN_STREAM_LEFT_SQL = with_parts(TXN_PARSED, ACCOUNT_CHANGES, _PAIR_SIDES, select=_PAIR_SELECT.format(how="LEFT"))
ACCOUNT_TXN_STREAM_RIGHT_SQL = with_parts(TXN_PARSED, ACCOUNT_CHANGES, _PAIR_SIDES, select=_PAIR_SELECT.format(how="RIGHT"))
ACCOUNT_TXN_STREAM_FULL_SQL = with_parts(TXN_PARSED, ACCOUNT_CHANGES, _PAIR_SIDES, select=_PAIR_SELECT.format(how="FULL"))

_FROM_START = r"""
txn_start AS (
  SELECT rec_partition, min(rec_offset) AS start_offset FROM txn_raw
  WHERE rec_ts >= TIMESTAMPTZ '2024-03-08 00:00:00+00' GROUP BY rec_partition),
txn_after AS (SELECT r.* FROM txn_raw r JOIN txn_start s USING (rec_partition) WHERE r.rec_offset >= s.start_offset),
acc_start AS (
  SELECT rec_partition, min(rec_offset) AS start_offset FROM account_cdc
  WHERE rec_ts >= TIMESTAMPTZ '2024-03-08 00:00:00+00' GROUP BY rec_partition),
acc_after AS (SELECT r.* FROM account_cdc r JOIN acc_start s USING (rec_partition) WHERE r.rec_offset >= s.start_offset)
"""
ACCOUNT_TXN_CORRELATED_FROM_LATEST_SQL = with_parts(
    _FROM_START,
    TXN_PARSED.replace("FROM txn_raw)", "FROM txn_after)"),
    ACCOUNT_CHANGES.replace("FROM account_cdc)", "FROM acc_after)"),
    _PAIR_SIDES,
    select=_PAIR_SELECT.format(how="INNER"),
)

_AS_OF = r"""
acc_point AS (
  SELECT account_id, _rowtime,
         arg_max(struct_pack(account_name := account_name, account_type := account_type,
                             account_balance := account_balance, deleted := deleted), _offset) AS r
  FROM acc_changes WHERE account_id IS NOT NULL GROUP BY account_id, _rowtime),
acc_ids AS (SELECT DISTINCT account_id FROM acc_changes WHERE account_id IS NOT NULL),
enriched AS (
  SELECT t.*, a.account_id AS found_id, a.r AS r
  FROM txn_staged t ASOF LEFT JOIN acc_point a ON t.acc_no = a.account_id AND t._rowtime >= a._rowtime)
"""
_ENRICHED_SELECT = """
SELECT CASE WHEN NOT r.deleted THEN found_id END AS join_key, txn_id, txn_code, txn_amt,
       CASE WHEN NOT r.deleted THEN r.account_name END AS account_name,
       CASE WHEN NOT r.deleted THEN r.account_type END AS account_type,
       CASE WHEN NOT r.deleted THEN r.account_balance END AS account_balance,
       _partition, _offset
FROM enriched"""
TXN_ENRICHED_SQL = with_parts(TXN_PARSED, ACCOUNT_CHANGES, _AS_OF, select=_ENRICHED_SELECT)
TXN_ENRICHED_INNER_SQL = with_parts(
    TXN_PARSED, ACCOUNT_CHANGES, _AS_OF, select=f"SELECT * FROM ({_ENRICHED_SELECT}) WHERE join_key IS NOT NULL"
)
TXN_ACCOUNT_MISSES_SQL = with_parts(
    TXN_PARSED,
    ACCOUNT_CHANGES,
    _AS_OF,
    select="""
SELECT _partition, _offset, txn_id, acc_no,
       CASE WHEN acc_no IS NULL THEN 'no_account'
            WHEN acc_no NOT IN (SELECT account_id FROM acc_ids) THEN 'unknown'
            WHEN found_id IS NULL THEN 'not_yet'
            ELSE 'deleted' END AS reason
FROM enriched WHERE found_id IS NULL OR r.deleted""",
)

_LATEST_BESIDE = """
SELECT {key}l.acc_no, a.account_id, a.account_name, a.account_type, l.latest_txn_id, l.latest_txn_amt, l.latest_txn_dt
FROM latest_txn l {how} JOIN account_table a ON l.acc_no = a.account_id"""
ACCOUNT_LATEST_TXN_SQL = with_parts(
    TXN_PARSED, LATEST_TXN, ACCOUNT_CHANGES, ACCOUNT_TABLE, select=_LATEST_BESIDE.format(key="", how="LEFT")
)
_KEY = "coalesce(l.acc_no, a.account_id) AS _key, "
ACCOUNT_LATEST_TXN_INNER_SQL = with_parts(
    TXN_PARSED, LATEST_TXN, ACCOUNT_CHANGES, ACCOUNT_TABLE, select=_LATEST_BESIDE.format(key=_KEY, how="INNER")
)
ACCOUNT_LATEST_TXN_RIGHT_SQL = with_parts(
    TXN_PARSED, LATEST_TXN, ACCOUNT_CHANGES, ACCOUNT_TABLE, select=_LATEST_BESIDE.format(key=_KEY, how="RIGHT")
)
ACCOUNT_LATEST_TXN_FULL_SQL = with_parts(
    TXN_PARSED, LATEST_TXN, ACCOUNT_CHANGES, ACCOUNT_TABLE, select=_LATEST_BESIDE.format(key=_KEY, how="FULL")
)
ACCOUNT_ACTIVITY_SUMMARY_SQL = with_parts(
    TXN_PARSED,
    LATEST_TXN,
    ACCOUNT_CHANGES,
    ACCOUNT_TABLE,
    select="""
SELECT a.account_id, a.account_name, a.account_type, a.account_balance,
       coalesce(s.txn_count, 0) AS txn_count, s.txn_amount_total, l.latest_txn_id
FROM account_table a
LEFT JOIN (SELECT acc_no, count(*) AS txn_count, sum(txn_amt) AS txn_amount_total
           FROM txn_staged WHERE acc_no IS NOT NULL GROUP BY acc_no) s ON s.acc_no = a.account_id
LEFT JOIN latest_txn l ON l.acc_no = a.account_id""",
)
