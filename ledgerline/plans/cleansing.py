"""Clean, fully typed transactions, and what is wrong with the rest.

Known formatting faults are repaired: white space around fields, thousands
commas, day-first dates, and the case of account numbers and channels.
Records that stay invalid go to a quarantine with the fields that fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import field_at, split_literal
from ledgerline.operators.routing import accept_rule
from ledgerline.plans.sql_parts import TXN_PARSED, with_parts
from ledgerline.plans.store import write_table
from ledgerline.plans.transactions import RECORD_ORDER
from ledgerline.session import ensure_utc, new_run_dir
from ledgerline.sources.transactions import DELIMITER, TXN_FIELDS, read_txn_records

BLANKS = " \t\n\x0b\x0c\r"
CHANNELS = ["ATM", "Mobile", "App", "Branch", "Web"]
AMOUNT = r"^[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?$"
ACCOUNT = r"^[Aa][Cc][Cc][0-9]{10}$"
# Times as written, with the pattern that reads them.
TIMES = {
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$": "yyyy-MM-dd HH:mm:ss",
    r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$": "dd/MM/yyyy HH:mm:ss",
}


def _time(text: Column) -> Column:
    return F.coalesce(*[F.when(text.rlike(written), F.try_to_timestamp(text, F.lit(pattern))) for written, pattern in TIMES.items()])


def _clean(name: str, text: Column) -> Column:
    """A field's typed value; NULL if it cannot be repaired."""
    if name == "txn_id":
        return F.when(text != "", text)
    if name == "txn_amt":
        return F.when(text.rlike(AMOUNT), F.regexp_replace(text, ",", "").try_cast("double"))
    if name == "acc_no":
        return F.when(text.rlike(ACCOUNT), F.upper(text))
    if name == "channel":
        return F.coalesce(*[F.when(F.lower(text) == c.lower(), F.lit(c)) for c in CHANNELS])
    return _time(text) if name in ("txn_dt", "update_ts") else text


def cleaned(txn: DataFrame) -> DataFrame:
    """Raw records with their eight cleaned values and ``failing``, the names of those without one."""
    rows = txn.withColumn("_fields", split_literal("raw_message", DELIMITER))
    rows = rows.withColumn("_fields", F.transform("_fields", lambda f: F.btrim(f, F.lit(BLANKS))))
    rows = rows.select("raw_message", *RECORD_ORDER, *[_clean(name, field_at("_fields", i)).alias(name) for i, name in enumerate(TXN_FIELDS, start=1)])
    failing = F.array_compact(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in TXN_FIELDS]))
    return rows.withColumn("failing", failing)


def once_each(rows: DataFrame) -> DataFrame:
    """Valid accepted rows, equal ones as one transaction at the place of the first."""
    kept = rows.where((F.size("failing") == 0) & accept_rule())
    first = kept.groupBy(*TXN_FIELDS).agg(F.min(F.struct(*RECORD_ORDER)).alias("first"))
    return first.select(*TXN_FIELDS, "first._partition", "first._offset", "first._rowtime")


def txn_cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean transaction table, stored beside its ``quarantine`` of invalid records."""
    ensure_utc(spark)
    root = new_run_dir(spark, "txn_cleansed")
    rows = cleaned(read_txn_records(spark, tables_dir, distinct=False))
    write_table(rows.where(F.size("failing") > 0).select("raw_message", *RECORD_ORDER, "failing").distinct(), f"{root}/quarantine")
    write_table(once_each(rows), f"{root}/transactions")
    return spark.read.parquet(f"{root}/transactions")


# Reference SQL (DuckDB) stating what the job returns; see plans.sql_parts.

_FIELD = "trim(raw_fields[{}], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_SQL_TIME = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9:]{{8}}') THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') "
    "WHEN regexp_full_match({0}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9:]{{8}}') THEN try_strptime({0}, '%d/%m/%Y %H:%M:%S') END"
)
TXN_CLEANSED_SQL = with_parts(
    TXN_PARSED,
    f"""
trimmed AS (
  SELECT {', '.join(f'{_FIELD.format(i)} AS {name}' for i, name in enumerate(TXN_FIELDS, start=1))}, _partition, _offset, _rowtime
  FROM txn_split WHERE len(raw_fields) >= 8),
typed AS (
  SELECT txn_id, txn_type, txn_code, TRY_CAST(replace(txn_amt, ',', '') AS DOUBLE) AS txn_amt, upper(acc_no) AS acc_no,
         timezone('UTC', {_SQL_TIME.format('txn_dt')}) AS txn_dt,
         list_extract(['ATM', 'Mobile', 'App', 'Branch', 'Web'], list_position(['atm', 'mobile', 'app', 'branch', 'web'], lower(channel))) AS channel,
         timezone('UTC', {_SQL_TIME.format('update_ts')}) AS update_ts, _partition, _offset, _rowtime
  FROM trimmed
  WHERE txn_id <> '' AND regexp_full_match(acc_no, '[Aa][Cc][Cc][0-9]{{10}}')
    AND regexp_full_match(txn_amt, '[+-]?([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)([.][0-9]+)?'))""",
    select="""
SELECT * FROM typed
WHERE txn_dt IS NOT NULL AND update_ts IS NOT NULL AND channel IS NOT NULL AND (txn_id NOT IN ('000000', '999999') OR channel <> 'Mobile')
QUALIFY row_number() OVER (PARTITION BY txn_id, txn_type, txn_code, txn_amt, acc_no, txn_dt, channel, update_ts ORDER BY _rowtime, _partition, _offset) = 1""",
)
