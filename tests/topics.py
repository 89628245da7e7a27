"""Small topic dumps built by the tests.

Every record is made up for the tests.  Times are written as offsets in
seconds from a base instant so that cases read like the timelines they test.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA

BASE = dt.datetime(2024, 2, 9, 10, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float, base: dt.datetime = BASE) -> dt.datetime:
    return base + dt.timedelta(seconds=seconds)


def txn_message(txn_id, txn_type, code, amount, acc, txn_dt, channel, update_ts) -> str:
    return "|".join([txn_id, txn_type, code, amount, acc, txn_dt, channel, update_ts])


def account_value(name, balance, acc_type, update_ts, op="c") -> str:
    return json.dumps(
        {"ACCOUNT_NAME": name, "ACCOUNT_BALANCE": balance, "ACCOUNT_TYPE": acc_type, "UPDATE_TS": update_ts, "__OP": op}
    )


def login_value(device="iOS", status="SUCCESS") -> str:
    return json.dumps({"DEVICE_TYPE": device, "LOGIN_STATUS": status})


def write_tables(spark: SparkSession, folder: str, txn=(), accounts=(), logins=()) -> str:
    """Write the three topic dumps; rows are (partition, offset, time, ...)."""
    spark.createDataFrame(list(txn), RAW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/txn_raw.parquet")
    spark.createDataFrame(list(accounts), KEYED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/account_cdc.parquet")
    spark.createDataFrame(list(logins), KEYED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/login_events.parquet")
    return folder


def key(text: str) -> str:
    return json.dumps(text)
