"""The daily business report, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import local_date
from ledgerline.operators.changelog import latest_row
from ledgerline.operators.joins import as_of_join
from ledgerline.operators.windows import UTC7
from ledgerline.plans.cleansing import BLANKS, TXN_CLEANSED_SQL, txn_cleansed
from ledgerline.plans.history import ACCOUNT_HISTORY_SQL
from ledgerline.plans.sql_parts import local_day_utc7, with_parts
from ledgerline.plans.store import write_table
from ledgerline.session import new_run_dir
from ledgerline.sources.accounts import account_changes

ACCOUNT_TYPES = ["Savings", "Current", "Fixed Deposit", "Loan", "Credit"]
DIMENSIONS = ["channel", "txn_type", "account_type"]


def known_type(text: Column) -> Column:
    """One of the bank's account types, however it is written, or ``Unknown``."""
    plain = F.lower(F.btrim(text, F.lit(BLANKS)))
    return F.coalesce(*[F.when(plain == t.lower(), F.lit(t)) for t in ACCOUNT_TYPES], F.lit("Unknown"))


def with_subtotals(txn: DataFrame) -> DataFrame:
    """Counts and totals per day for every combination of dimensions; NULL stands for all values.

    Each account's transactions are combined first.  An account then counts
    once per group by counting rows, and no group gathers its accounts.  The
    rows of an account and day lie together before they are copied to the
    levels, so the copies are combined without moving them.
    """
    per_account = txn.groupBy("day", *DIMENSIONS, "acc_no").agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amt").alias("total"))
    kept = [level for size in range(len(DIMENSIONS) + 1) for level in combinations(DIMENSIONS, size)]
    value = lambda c, level: (F.col(c) if c in level else F.lit(None).cast("string")).alias(c)
    levels = F.array(*[F.struct(F.lit(i).alias("level"), *[value(c, level) for c in DIMENSIONS]) for i, level in enumerate(kept)])
    copied = per_account.repartition("day", "acc_no").select("day", "acc_no", "n", "total", F.inline(levels))
    once = copied.groupBy("day", "acc_no", "level", *DIMENSIONS).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return once.groupBy("day", *DIMENSIONS).agg(F.sum("n").alias("txn_count"), F.sum("total").alias("amount_total"), F.count(F.lit(1)).alias("account_count"))


def txn_business_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean transactions per day by channel, transaction type and account type, written as a stored table.

    The account type is the one that held at the time of the transaction.
    """
    clean = txn_cleansed(spark, tables_dir).select("acc_no", "_rowtime", "txn_amt", "channel", "txn_type")
    changes = account_changes(spark, tables_dir, distinct=False).where(F.col("account_id").isNotNull())
    states = latest_row(changes, ["account_id", "_rowtime"], ["_offset", "_partition"], ["account_type", "_offset"])
    placed = as_of_join(clean, states, "acc_no", "account_id", "_rowtime", "_rowtime", "_offset", ["account_type"])
    txn = placed.select("acc_no", "txn_amt", "channel", "txn_type", local_date("_rowtime", UTC7).alias("day"), known_type(F.col("_match.account_type")).alias("account_type"))
    path = new_run_dir(spark, "txn_business_report")
    write_table(with_subtotals(txn), path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB) stating what the job returns; see plans.sql_parts.

TXN_BUSINESS_REPORT_SQL = with_parts(
    f"clean AS ({TXN_CLEANSED_SQL})",
    f"history AS ({ACCOUNT_HISTORY_SQL})",
    f"""
typed AS (
  SELECT {local_day_utc7('_rowtime')} AS day, channel, txn_type, txn_amt, acc_no,
         coalesce(list_extract({ACCOUNT_TYPES}, list_position({[t.lower() for t in ACCOUNT_TYPES]},
           lower(trim(account_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))))), 'Unknown') AS account_type
  FROM clean LEFT JOIN history ON account_id = acc_no AND _rowtime >= valid_from AND (valid_to IS NULL OR _rowtime < valid_to))""",
    select="""
SELECT day, channel, txn_type, account_type, count(*) AS txn_count, sum(txn_amt) AS amount_total, count(DISTINCT acc_no) AS account_count
FROM typed GROUP BY day, CUBE (channel, txn_type, account_type)""",
)
