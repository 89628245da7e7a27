"""The keyed JSON account changelog.

The key is the account id as a JSON string.  The value is a JSON object
with the full row, or NULL for a delete (tombstone).  ``__OP`` is carried
as data and never interpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import json_field, json_number, object_value, parse, string_value
from ledgerline.functions.time import parse_update_ts
from ledgerline.operators.filters import keep
from ledgerline.sources.topics import KEYED_SCHEMA, distinct_records, read_records, record_columns, table_path

ACCOUNT_COLUMNS = ["account_id", "account_name", "account_balance", "account_type", "update_ts", "op"]


def read_account_records(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    raw = read_records(spark, table_path(tables_dir, "account_cdc"), KEYED_SCHEMA)
    return distinct_records(raw) if distinct else raw


def decode_accounts(records: DataFrame) -> DataFrame:
    """Typed account changes; undecodable values are left out.

    ``deleted`` is true exactly for tombstones, whose payload is all NULL.
    """
    parsed = records.select(
        "msg_key",
        "msg_value",
        parse("msg_key").alias("_key"),
        parse("msg_value").alias("_value"),
        F.col("msg_value").isNull().alias("deleted"),
        *record_columns(records),
    )
    decoded = keep(
        parsed.select(
            string_value(F.col("_key"), "msg_key").alias("account_id"),
            object_value(F.col("_value"), "msg_value").alias("_obj"),
            "deleted",
            "_rowtime",
            "_partition",
            "_offset",
        ),
        lambda r: r["deleted"] | r["_obj"].isNotNull(),
        carry=["_rowtime", "_partition", "_offset"],
    )
    return decoded.select(
        "account_id",
        json_field(F.col("_obj"), "ACCOUNT_NAME").alias("account_name"),
        json_number(F.col("_obj"), "ACCOUNT_BALANCE").alias("account_balance"),
        json_field(F.col("_obj"), "ACCOUNT_TYPE").alias("account_type"),
        parse_update_ts(F.col("_obj")).alias("update_ts"),
        json_field(F.col("_obj"), "__OP").alias("op"),
        "deleted",
        "_rowtime",
        "_partition",
        "_offset",
    )


def account_changes(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Decoded account changes.  With ``distinct=False`` a record delivered
    twice appears twice, which folds to the last row per key cannot see."""
    return decode_accounts(read_account_records(spark, tables_dir, distinct))
