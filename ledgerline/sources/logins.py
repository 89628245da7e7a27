"""The keyed JSON login topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json import json_field, object_value, parse, string_value
from ledgerline.operators.filters import keep
from ledgerline.sources.topics import KEYED_SCHEMA, distinct_records, read_records, record_columns, table_path


def read_login_records(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    raw = read_records(spark, table_path(tables_dir, "login_events"), KEYED_SCHEMA)
    return distinct_records(raw) if distinct else raw


def decode_logins(records: DataFrame) -> DataFrame:
    """Logins whose value is a JSON object; other fields are ignored."""
    parsed = records.select(
        "msg_key", "msg_value", parse("msg_key").alias("_key"), parse("msg_value").alias("_value"), *record_columns(records)
    )
    decoded = parsed.select(
        string_value(F.col("_key"), "msg_key").alias("user_id"),
        object_value(F.col("_value"), "msg_value").alias("_obj"),
        "_rowtime",
        "_partition",
        "_offset",
    )
    return (
        keep(decoded, lambda r: r["_obj"].isNotNull(), carry=["_rowtime", "_partition", "_offset"])
        .select(
            "user_id",
            json_field(F.col("_obj"), "DEVICE_TYPE").alias("device_type"),
            json_field(F.col("_obj"), "LOGIN_STATUS").alias("login_status"),
            "_rowtime",
            "_partition",
            "_offset",
        )
    )


def logins(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    return decode_logins(read_login_records(spark, tables_dir, distinct))


def keyed_logins(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """Logins with a readable user id: the input of every login aggregate."""
    return logins(spark, tables_dir, distinct).where(F.col("user_id").isNotNull())
