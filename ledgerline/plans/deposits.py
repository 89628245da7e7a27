"""Deposits that may have been split to stay below a reporting limit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.joins import as_of_join
from ledgerline.operators.scans import running_total
from ledgerline.operators.windows import sessionize
from ledgerline.plans.cleansing import TXN_CLEANSED_SQL, txn_cleansed
from ledgerline.plans.sql_parts import with_parts

REPORTING_LIMIT = 5000
PERIOD = dt.timedelta(hours=24)
#: Exact for every amount below the limit, with room for totals.
EXACT = "decimal(28,18)"


def structuring_cases(deposits: DataFrame, limit: float) -> DataFrame:
    """Runs of deposits that reach ``limit`` within 24 hours, per account.

    ``deposits`` has ``acc_no``, ``_rowtime`` and a decimal ``amount``, each
    below the limit.  A deposit adds its amount when made and takes it back 24
    hours later, so one running total gives the sum of the last 24 hours at any
    moment, and no task needs all deposits of an account.
    """
    made = F.struct(F.col("_rowtime").alias("at"), F.col("amount"), F.lit(True).alias("made"))
    expired = F.struct((F.col("_rowtime") + F.lit(PERIOD)).alias("at"), (-F.col("amount")).alias("amount"), F.lit(False).alias("made"))
    recent = running_total(deposits.select("acc_no", F.inline(F.array(made, expired))), ["acc_no"], "at", "amount", "recent")
    hits = recent.where(F.col("made") & (F.col("recent") >= limit))
    # Hits a full period apart belong to different cases.
    runs = sessionize(hits, ["acc_no"], "at", PERIOD.total_seconds() - 1e-6, {"hits": F.lit(1).cast("long")})

    # With time running backwards, the run current at a deposit is the next one to end.
    backwards = lambda time: F.timestamp_micros(-F.unix_micros(time))
    placed = as_of_join(
        deposits.withColumn("back", backwards("_rowtime")), runs.withColumn("back", backwards("window_end")),
        "acc_no", "acc_no", "back", "back", "hits", ["window_start"],
    )
    first_hit = F.col("_match.window_start")
    return placed.where(F.col("_rowtime") > first_hit - F.lit(PERIOD)).groupBy("acc_no", first_hit.alias("first_hit")).agg(
        F.min("_rowtime").alias("first_time"),
        F.max("_rowtime").alias("last_time"),
        F.count(F.lit(1)).alias("deposit_count"),
        F.sum("amount").cast("double").alias("amount_total"),
    ).drop("first_hit")


def deposit_structuring_cases(spark: SparkSession, tables_dir: str, limit: float = REPORTING_LIMIT) -> DataFrame:
    """Accounts whose deposits, each below the reporting limit, together reach it within 24 hours."""
    clean = txn_cleansed(spark, tables_dir).where((F.col("txn_type") == "DEPOSIT") & (F.col("txn_amt") > 0) & (F.col("txn_amt") < limit))
    return structuring_cases(clean.select("acc_no", "_rowtime", F.col("txn_amt").cast(EXACT).alias("amount")), limit)


# Reference SQL (DuckDB) stating what the job returns; see plans.sql_parts.

DEPOSIT_STRUCTURING_CASES_SQL = with_parts(
    f"clean AS ({TXN_CLEANSED_SQL})",
    f"""
deposits AS (
  SELECT acc_no, epoch_us(_rowtime) AS t, _rowtime, CAST(CAST(txn_amt AS VARCHAR) AS DECIMAL(38, 18)) AS amount
  FROM clean WHERE txn_type = 'DEPOSIT' AND txn_amt > 0 AND txn_amt < {REPORTING_LIMIT}),
recent AS (
  SELECT *, sum(amount) OVER (PARTITION BY acc_no ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS total FROM deposits),
hits AS (
  SELECT acc_no, t, coalesce(t - lag(t) OVER (PARTITION BY acc_no ORDER BY t) >= 86400000000, true) AS opens
  FROM recent WHERE total >= {REPORTING_LIMIT}),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY acc_no ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM hits),
runs AS (SELECT acc_no, run, min(t) AS first_hit, max(t) AS last_hit FROM numbered GROUP BY ALL)""",
    select="""
SELECT acc_no, min(_rowtime) AS first_time, max(_rowtime) AS last_time, count(*) AS deposit_count, CAST(sum(amount) AS DOUBLE) AS amount_total
FROM runs JOIN deposits USING (acc_no) WHERE t > first_hit - 86400000000 AND t <= last_hit GROUP BY acc_no, run""",
)
