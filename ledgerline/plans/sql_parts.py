"""Building blocks of the reference SQL that states what each job returns.

The reference SQL is written for DuckDB over the three topic dumps
registered as views ``txn_raw``, ``account_cdc`` and ``login_events``.  It
is an independent formulation (``ASOF JOIN``, gaps-and-islands, integer
window arithmetic) used by the tests to check the Spark jobs row for row.
"""

from __future__ import annotations

TXN_PARSED = r"""
txn_records AS (SELECT DISTINCT rec_partition, rec_offset, rec_ts, raw_message FROM txn_raw),
txn_split AS (
  SELECT raw_message, string_split(raw_message, '|') AS raw_fields,
         rec_partition AS _partition, rec_offset AS _offset, rec_ts AS _rowtime
  FROM txn_records),
txn_parsed AS (
  SELECT raw_message, raw_fields, raw_fields[1] AS txn_id, raw_fields[2] AS txn_type, raw_fields[3] AS txn_code,
         CASE WHEN regexp_matches(raw_fields[4], '^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$')
              THEN CAST(regexp_extract(raw_fields[4], '^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$', 1) AS DOUBLE) END AS txn_amt,
         raw_fields[5] AS acc_no, raw_fields[6] AS txn_dt, raw_fields[7] AS channel, raw_fields[8] AS update_ts,
         _partition, _offset, _rowtime
  FROM txn_split),
txn_staged AS (
  SELECT * EXCLUDE (raw_message) FROM txn_parsed
  WHERE txn_id NOT IN ('000000', '999999') OR channel <> 'Mobile')
"""

ACCOUNT_CHANGES = r"""
acc_records AS (SELECT DISTINCT rec_partition, rec_offset, rec_ts, msg_key, msg_value FROM account_cdc),
acc_json AS (
  SELECT CASE WHEN json_valid(msg_key) AND json_type(CAST(msg_key AS JSON)) = 'VARCHAR'
              THEN CAST(msg_key AS JSON) ->> '$' END AS account_id,
         CASE WHEN json_valid(msg_value) AND json_type(CAST(msg_value AS JSON)) = 'OBJECT'
              THEN CAST(msg_value AS JSON) END AS j,
         msg_value IS NULL AS deleted, rec_ts AS _rowtime, rec_partition AS _partition, rec_offset AS _offset
  FROM acc_records),
acc_changes AS (
  SELECT account_id,
         j ->> '$.ACCOUNT_NAME' AS account_name,
         CASE WHEN json_type(j, '$.ACCOUNT_BALANCE') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(j ->> '$.ACCOUNT_BALANCE' AS DOUBLE) END AS account_balance,
         j ->> '$.ACCOUNT_TYPE' AS account_type,
         CASE WHEN json_type(j, '$.UPDATE_TS') = 'VARCHAR'
              THEN timezone('UTC', try_strptime(j ->> '$.UPDATE_TS', ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%S']))
              WHEN json_type(j, '$.UPDATE_TS') IN ('UBIGINT', 'BIGINT')
              THEN timezone('UTC', epoch_ms(CAST(j ->> '$.UPDATE_TS' AS BIGINT))) END AS update_ts,
         j ->> '$.__OP' AS op,
         deleted, _rowtime, _partition, _offset
  FROM acc_json WHERE deleted OR j IS NOT NULL)
"""

ACCOUNT_TABLE = r"""
acc_keyed AS (SELECT * FROM acc_changes WHERE account_id IS NOT NULL),
acc_last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY _offset DESC, _partition DESC) AS rn
    FROM acc_keyed) WHERE rn = 1),
account_table AS (
  SELECT account_id, account_name, account_balance, account_type, update_ts, op FROM acc_last WHERE NOT deleted)
"""

LATEST_TXN = r"""
latest_txn AS (
  SELECT acc_no,
         arg_max(txn_id, (epoch_us(_rowtime), _partition, _offset)) FILTER (WHERE txn_id IS NOT NULL) AS latest_txn_id,
         arg_max(txn_type, (epoch_us(_rowtime), _partition, _offset)) FILTER (WHERE txn_type IS NOT NULL) AS latest_txn_type,
         arg_max(txn_amt, (epoch_us(_rowtime), _partition, _offset)) FILTER (WHERE txn_amt IS NOT NULL) AS latest_txn_amt,
         arg_max(txn_dt, (epoch_us(_rowtime), _partition, _offset)) FILTER (WHERE txn_dt IS NOT NULL) AS latest_txn_dt
  FROM txn_staged WHERE acc_no IS NOT NULL GROUP BY acc_no)
"""

LOGINS = r"""
login_records AS (SELECT DISTINCT rec_partition, rec_offset, rec_ts, msg_key, msg_value FROM login_events),
login_json AS (
  SELECT CASE WHEN json_valid(msg_key) AND json_type(CAST(msg_key AS JSON)) = 'VARCHAR'
              THEN CAST(msg_key AS JSON) ->> '$' END AS user_id,
         CASE WHEN json_valid(msg_value) AND json_type(CAST(msg_value AS JSON)) = 'OBJECT'
              THEN CAST(msg_value AS JSON) END AS j,
         rec_ts AS _rowtime, rec_partition AS _partition, rec_offset AS _offset
  FROM login_records),
logins AS (
  SELECT user_id, j ->> '$.DEVICE_TYPE' AS device_type, j ->> '$.LOGIN_STATUS' AS login_status,
         _rowtime, _partition, _offset
  FROM login_json WHERE j IS NOT NULL),
keyed_logins AS (SELECT *, epoch_ms(_rowtime) AS t_ms FROM logins WHERE user_id IS NOT NULL)
"""


def ts_ms(expr: str) -> str:
    """A UTC instant from epoch milliseconds."""
    return f"timezone('UTC', epoch_ms(CAST({expr} AS BIGINT)))"


def hms_utc7(expr_ms: str) -> str:
    """Wall-clock HH:MM:SS at UTC+7 of epoch milliseconds."""
    return f"strftime(epoch_ms(CAST({expr_ms} AS BIGINT) + 25200000), '%H:%M:%S')"


def local_day_utc7(instant: str) -> str:
    return f"CAST(epoch_ms(epoch_ms({instant}) + 25200000) AS DATE)"


def with_parts(*parts: str, select: str) -> str:
    """``WITH`` the given CTE blocks, then the final ``SELECT``."""
    ctes = ",\n".join(p.strip().rstrip(",") for p in parts)
    return f"WITH {ctes}\n{select.strip()}\n"
