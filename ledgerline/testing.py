"""Comparing a Spark result with reference SQL run on DuckDB.

Both sides are brought to plain Python values: instants as UTC epoch
microseconds, doubles rounded to a relative tolerance, arrays as tuples and
JSON texts (optionally) parsed.  The rows are then compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("txn_raw", "account_cdc", "login_events")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value, json_cols: bool = False, digits: int = 9):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, int) and not isinstance(value, bool):
        value = float(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        if value == 0:
            return 0.0
        mag = math.floor(math.log10(abs(value)))
        return round(value, digits - 1 - mag)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC") if value.tzinfo else value.tz_localize("UTC")
        return ts.value // 1000
    if isinstance(value, dt.datetime):
        ts = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        return int(ts.timestamp() * 1_000_000)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v) for v in value)
    if json_cols and isinstance(value, str):
        try:
            return json.dumps(_json_norm(json.loads(value)), sort_keys=True)
        except ValueError:
            return value
    return value


def _json_norm(obj):
    if isinstance(obj, dict):
        return {k: _json_norm(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_json_norm(v) for v in obj]
    if isinstance(obj, (int, float)) and not isinstance(obj, bool):
        return _norm(float(obj))
    return obj


def rows_of(frame: pd.DataFrame, columns: list[str], json_columns: tuple[str, ...] = ()) -> Counter:
    out = Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(_norm(v, json_cols=(c in json_columns)) for c, v in zip(columns, rec))] += 1
    return out


def spark_rows(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        [tuple(r) for r in df.collect()], columns=df.columns
    ) if df.columns else pd.DataFrame()


def compare(df: DataFrame, tables_dir: str, sql: str, json_columns: tuple[str, ...] = ()) -> tuple[bool, str]:
    """Whether ``df`` equals the SQL result as a multiset; a short diff if not."""
    expected = duckdb_result(tables_dir, sql)
    got = spark_rows(df)
    if list(expected.columns) != list(got.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    a = rows_of(got, list(got.columns), json_columns)
    b = rows_of(expected, list(expected.columns), json_columns)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_spark = a - b
    only_sql = b - a
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark e.g. {list(only_spark)[:3]}; only in sql e.g. {list(only_sql)[:3]}"
    )
