"""Raw pipe-delimited transactions.

A message is ``txn_id|txn_type|txn_code|txn_amt|acc_no|txn_dt|channel|update_ts``.
Fields are taken by 1-based position and are NULL when absent; text is kept
exactly as sent.  Only the amount is typed, and only when it is a plain
decimal number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.text import field_at, parse_plain_decimal, split_literal
from ledgerline.sources.topics import RAW_SCHEMA, distinct_records, read_records, record_columns, table_path

TXN_FIELDS = ["txn_id", "txn_type", "txn_code", "txn_amt", "acc_no", "txn_dt", "channel", "update_ts"]
DELIMITER = "|"


def read_txn_records(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Raw transaction records with record columns.

    ``distinct=False`` keeps copies of a record delivered twice, for jobs
    whose result is the same either way (latest-value folds) or that drop
    copies inside a shuffle they already make.
    """
    raw = read_records(spark, table_path(tables_dir, "txn_raw"), RAW_SCHEMA)
    return decode_txn_records(distinct_records(raw) if distinct else raw)


def decode_txn_records(records: DataFrame) -> DataFrame:
    """``raw_message`` with ``_rowtime``, ``_partition`` and ``_offset``."""
    return records.select("raw_message", *record_columns(records))


def parse_transactions(txn: DataFrame) -> DataFrame:
    """Split each message once and name its eight fields."""
    fields = txn.withColumn("raw_fields", split_literal("raw_message", DELIMITER))
    named = []
    for pos, name in enumerate(TXN_FIELDS, start=1):
        value = field_at("raw_fields", pos)
        if name == "txn_amt":
            value = parse_plain_decimal(value)
        named.append(value.alias(name))
    return fields.select("raw_message", "raw_fields", *named, "_partition", "_offset", "_rowtime")


def transactions(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Parsed transactions, whatever the routing rules say."""
    return parse_transactions(read_txn_records(spark, tables_dir, distinct))
