"""Account history: how each account looked over time, and what moved its balance.

An account's state at a moment is its last record by ``(_rowtime, _offset,
_partition)`` up to then.  All jobs here cut time into blocks and carry what
a block needs from earlier ones, so an account with very many changes is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.time import local_date
from ledgerline.operators.joins import as_of_join
from ledgerline.operators.scans import previous_value
from ledgerline.operators.windows import UTC7
from ledgerline.plans.sql_parts import ACCOUNT_CHANGES, TXN_PARSED, local_day_utc7, with_parts
from ledgerline.plans.store import write_table
from ledgerline.plans.transactions import once, staged_with_copies
from ledgerline.session import ensure_utc, new_run_dir
from ledgerline.sources.accounts import account_changes
from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA, read_records, table_path

SHOWN = ["account_name", "account_type", "account_balance"]
TIME_ORDER = ["_rowtime", "_offset", "_partition"]
BLOCK_SECONDS = 3600


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account records with a readable id, copies included, each with its block of time."""
    ensure_utc(spark)
    changes = account_changes(spark, tables_dir, distinct=False).where(F.col("account_id").isNotNull())
    return changes.withColumn("_blk", F.floor(F.unix_seconds("_rowtime") / BLOCK_SECONDS))


def spans(changes: DataFrame) -> DataFrame:
    """One row per account and longest span of time in which name, type and balance stay the same.

    ``changes`` carry ``_blk``.  ``valid_to`` is the moment the next span or a
    delete takes over, NULL if nothing does.
    """
    state = F.struct(*SHOWN, "deleted")
    moments = changes.groupBy("account_id", "_blk", "_rowtime").agg(F.max_by(state, F.struct("_offset", "_partition")).alias("state"))
    known = previous_value(moments, ["account_id"], ["_rowtime"], "state", "before", "_blk")
    turns = known.where(~F.equal_null("state", "before"))
    # The next turn is the previous one when time runs backwards.
    turns = turns.select("account_id", "state", F.col("_rowtime").alias("valid_from"), (-F.unix_micros("_rowtime")).alias("back"), (-F.col("_blk")).alias("_blk"))
    dated = previous_value(turns, ["account_id"], ["back"], "valid_from", "valid_to", "_blk")
    return dated.where(~F.col("state.deleted")).select("account_id", *[f"state.{c}" for c in SHOWN], "valid_from", "valid_to")


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated history of every account, written as a stored table."""
    path = new_run_dir(spark, "account_history")
    write_table(spans(_changes(spark, tables_dir)), path)
    return spark.read.parquet(path)


def account_balance_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account change with the balance movement since the one before, beside the transactions between the two."""
    changes = _changes(spark, tables_dir)
    record = ["_partition", "_offset", "_rowtime"]
    with_place = changes.withColumn("at", F.struct(*record, "account_balance", "deleted"))
    with_place = with_place.select("account_id", "account_balance", "deleted", *record, "_blk", "at")
    known = previous_value(with_place, ["account_id"], TIME_ORDER, "at", "prev", "_blk", drop_copies=True).where(~F.col("deleted"))

    # A transaction lies between the change current at its time and the next one.
    txn = staged_with_copies(spark, tables_dir).where(F.col("acc_no").isNotNull())
    placed = as_of_join(
        txn.select("acc_no", "txn_amt", *record), changes, "acc_no", "account_id", "_rowtime", "_rowtime", "_offset",
        ["_partition", "_offset"], distinct_on=["_partition", "_offset"],
    )
    between = placed.where(F.col("_match").isNotNull()).groupBy(F.col("_match._partition").alias("p"), F.col("_match._offset").alias("o"))
    between = between.agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amt").alias("total"))
    after = F.col("prev").isNotNull() & ~F.col("prev.deleted")
    joined = known.join(between, after & (F.col("prev._partition") == F.col("p")) & (F.col("prev._offset") == F.col("o")), "left")
    # Of several changes in one millisecond only the last has transactions after it.
    return joined.select(
        "account_id",
        *record,
        "account_balance",
        F.when(after, F.col("prev._rowtime")).alias("previous_rowtime"),
        F.when(after, F.col("account_balance") - F.col("prev.account_balance")).alias("balance_change"),
        F.when(after, F.coalesce("n", F.lit(0))).alias("txn_count"),
        F.col("total").alias("txn_amount_total"),
    )


def account_daily_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account and day at UTC+7: opening and closing balance beside the day's accepted transactions."""
    changes = _changes(spark, tables_dir)
    day = local_date("_rowtime", UTC7).alias("day")
    place = F.struct(*TIME_ORDER)
    balance = F.when(~F.col("deleted"), F.col("account_balance"))
    # Copies of a record are dropped on the few columns that are needed.
    rows = changes.select("account_id", day, place.alias("at"), balance.alias("balance")).distinct()
    closing = rows.groupBy("account_id", "day").agg(F.max_by(F.struct("balance"), "at").alias("closing"), F.count(F.lit(1)).alias("change_count"))
    txn = once(staged_with_copies(spark, tables_dir).where(F.col("acc_no").isNotNull()), "acc_no", "_rowtime", "txn_amt")
    txn = txn.groupBy(F.col("acc_no").alias("account_id"), day).agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amt").alias("txn_amount_total"))
    txn = txn.join(closing.select("account_id").distinct(), "account_id", "left_semi")
    both = closing.join(txn, ["account_id", "day"], "full")
    # A window per account: one row for each of its days.
    return both.selectExpr(
        "account_id",
        "day",
        "last(closing, true) OVER (PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING).balance AS opening_balance",
        "last(closing, true) OVER (PARTITION BY account_id ORDER BY day ROWS UNBOUNDED PRECEDING).balance AS closing_balance",
        "coalesce(change_count, 0) AS change_count",
        "coalesce(txn_count, 0) AS txn_count",
        "txn_amount_total",
    )


def daily_averages(dated: DataFrame, end: Column) -> DataFrame:
    """Average balance per account and day at UTC+7, each balance weighted by how long it stood.

    ``dated`` are spans; those without ``valid_to`` last until ``end``.
    """
    until = F.coalesce("valid_to", end)
    last_moment = until - F.expr("INTERVAL 1 MICROSECOND")
    days = F.sequence(local_date("valid_from", UTC7), local_date(last_moment, UTC7))
    stood = dated.where(F.col("account_balance").isNotNull()).select("account_id", "account_balance", "valid_from", until.alias("until"), F.explode(days).alias("day"))
    midnight = lambda day: F.to_utc_timestamp(day.cast("timestamp"), UTC7)
    start, stop = F.greatest("valid_from", midnight(F.col("day"))), F.least("until", midnight(F.date_add("day", 1)))
    stood = stood.select("account_id", "day", "account_balance", (F.unix_millis(stop) - F.unix_millis(start)).alias("ms"))
    weighted = F.sum(F.col("account_balance") * F.col("ms")) / F.sum("ms")
    # Rounding must not carry the mean past the balances it is made of.
    average = F.greatest(F.min("account_balance"), F.least(F.max("account_balance"), weighted))
    return stood.groupBy("account_id", "day").agg(average.alias("average_balance"), F.sum("ms").alias("covered_ms"))


def account_average_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's average balance per day, the base for interest and fees.

    Balances that still stand count to the end of the latest day with an account record.
    """
    ensure_utc(spark)
    latest = account_changes(spark, tables_dir, distinct=False).agg(F.date_add(local_date(F.max("_rowtime"), UTC7), 1).alias("next_day")).first()
    end = F.to_utc_timestamp(F.lit(latest.next_day).cast("timestamp"), UTC7)
    return daily_averages(spans(_changes(spark, tables_dir)), end)


def with_day_known(rows: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``known_on``: the latest day (UTC+7) that the row's topic partition had reached when the row arrived.

    A day closes in a partition with the first record of a later day, so a
    row is known at the close of ``known_on`` and of every day after it.
    ``records`` is the whole topic.  Of it one entry per partition and day is
    broadcast.
    """
    first = records.groupBy("rec_partition", local_date("rec_ts", UTC7).alias("day")).agg(F.min("rec_offset").alias("first_offset"))
    reached = first.groupBy(F.col("rec_partition").alias("_partition")).agg(F.collect_list(F.struct("day", "first_offset")).alias("_reached"))
    known = F.array_max(F.transform(F.filter("_reached", lambda d: d["first_offset"] <= F.col("_offset")), lambda d: d["day"]))
    return rows.join(F.broadcast(reached), "_partition").withColumn("known_on", known).drop("_reached")


def account_statement_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statements that late records changed after their day had closed: issued beside corrected figures."""
    day = local_date("_rowtime", UTC7).alias("day")
    balance = F.when(~F.col("deleted"), F.col("account_balance")).alias("balance")
    changes = _changes(spark, tables_dir).select("account_id", *TIME_ORDER, balance).distinct()
    changes = with_day_known(changes, read_records(spark, table_path(tables_dir, "account_cdc"), KEYED_SCHEMA))
    states = changes.groupBy("account_id", day, "known_on").agg(F.max(F.struct(*TIME_ORDER, "balance")).alias("state"), F.count(F.lit(1)).alias("n"))

    # A state enters each kind of balance on a day of its own; from then on the latest state counts.
    none, state = F.lit(None).cast(states.schema["state"].dataType), F.col("state")
    enters = lambda on, kind, n, known: F.struct(
        on.alias("day"), *[(state if k == kind else none).alias(k) for k in ("closing", "issued_closing", "issued_opening")],
        n.alias("change_count"), known.alias("issued_change_count"),
    )
    own, zero = F.col("day"), F.lit(0).cast("long")
    in_time = F.when(F.col("known_on") == own, F.col("n")).otherwise(zero)
    moves = states.select("account_id", F.inline(F.array(
        enters(own, "closing", F.col("n"), in_time),
        enters(F.col("known_on"), "issued_closing", zero, zero),
        enters(F.greatest(F.date_add(own, 1), F.col("known_on")), "issued_opening", zero, zero),
    )))
    kinds = ["closing", "issued_closing", "issued_opening"]
    days = moves.groupBy("account_id", "day").agg(*[F.max(k).alias(k) for k in kinds], *[F.sum(c).alias(c) for c in ("change_count", "issued_change_count")])

    txn = once(staged_with_copies(spark, tables_dir).where(F.col("acc_no").isNotNull()), "acc_no", "_rowtime", "txn_amt")
    txn = with_day_known(txn, read_records(spark, table_path(tables_dir, "txn_raw"), RAW_SCHEMA)).withColumn("day", day)
    issued = F.col("known_on") == F.col("day")
    txn = txn.groupBy(F.col("acc_no").alias("account_id"), "day").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("txn_amt").alias("txn_amount_total"),
        F.count_if(issued).alias("issued_txn_count"),
        F.sum(F.when(issued, F.col("txn_amt"))).alias("issued_txn_amount_total"),
    )
    txn = txn.join(days.select("account_id").distinct(), "account_id", "left_semi")
    over = "OVER (PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND {})"
    now, before = over.format("CURRENT ROW"), over.format("1 PRECEDING")
    counts = ["change_count", "txn_count"]
    rows = days.join(txn, ["account_id", "day"], "full").selectExpr(
        "account_id",
        "day",
        f"max(issued_opening) {now}.balance AS issued_opening_balance",
        f"max(closing) {before}.balance AS opening_balance",
        f"max(issued_closing) {now}.balance AS issued_closing_balance",
        f"max(closing) {now}.balance AS closing_balance",
        *[f"coalesce({p}{c}, 0) AS {p}{c}" for c in counts for p in ("issued_", "")],
        "issued_txn_amount_total",
        "txn_amount_total",
    )
    changed = [f"NOT {c} <=> issued_{c}" for c in ("opening_balance", "closing_balance", *counts)]
    return rows.where("change_count + txn_count > 0").where(" OR ".join(changed))


# Reference SQL (DuckDB) stating what each job returns; see plans.sql_parts.

_KEYED = "acc_keyed AS (SELECT * FROM acc_changes WHERE account_id IS NOT NULL)"
ACCOUNT_HISTORY_SQL = with_parts(
    ACCOUNT_CHANGES,
    _KEYED,
    """
moments AS (
  SELECT * FROM acc_keyed QUALIFY row_number() OVER (PARTITION BY account_id, _rowtime ORDER BY _offset DESC, _partition DESC) = 1),
turns AS (
  SELECT *, lag(account_id) OVER w IS NOT DISTINCT FROM account_id AND lag(deleted) OVER w = deleted
            AND lag(account_name) OVER w IS NOT DISTINCT FROM account_name AND lag(account_type) OVER w IS NOT DISTINCT FROM account_type
            AND lag(account_balance) OVER w IS NOT DISTINCT FROM account_balance AS same
  FROM moments WINDOW w AS (PARTITION BY account_id ORDER BY _rowtime)),
dated AS (SELECT *, lead(_rowtime) OVER (PARTITION BY account_id ORDER BY _rowtime) AS valid_to FROM turns WHERE same IS NOT TRUE)""",
    select="SELECT account_id, account_name, account_type, account_balance, _rowtime AS valid_from, valid_to FROM dated WHERE NOT deleted",
)
ACCOUNT_BALANCE_RECONCILIATION_SQL = with_parts(
    TXN_PARSED,
    ACCOUNT_CHANGES,
    _KEYED,
    """
pairs AS (
  SELECT *, lag(_rowtime) OVER w AS prev_time, lag(account_balance) OVER w AS prev_balance, lag(deleted) OVER w AS prev_deleted
  FROM acc_keyed WINDOW w AS (PARTITION BY account_id ORDER BY _rowtime, _offset, _partition)),
kept AS (
  SELECT account_id, _partition, _offset, _rowtime, account_balance, CASE WHEN NOT prev_deleted THEN prev_time END AS previous_rowtime,
         CASE WHEN NOT prev_deleted THEN account_balance - prev_balance END AS balance_change
  FROM pairs WHERE NOT deleted)""",
    select="""
SELECT account_id, _partition, _offset, _rowtime, account_balance, previous_rowtime, balance_change,
       CASE WHEN previous_rowtime IS NOT NULL THEN coalesce(n, 0) END AS txn_count, total AS txn_amount_total
FROM kept LEFT JOIN (
  SELECT k._partition, k._offset, count(*) AS n, sum(t.txn_amt) AS total
  FROM kept k JOIN txn_staged t ON t.acc_no = k.account_id AND t._rowtime >= k.previous_rowtime AND t._rowtime < k._rowtime
  GROUP BY 1, 2) USING (_partition, _offset)""",
)
ACCOUNT_DAILY_STATEMENT_SQL = with_parts(
    TXN_PARSED,
    ACCOUNT_CHANGES,
    _KEYED,
    f"""
moves AS (
  SELECT account_id, {local_day_utc7('_rowtime')} AS day, true AS change, NULL AS txn_amt FROM acc_keyed
  UNION ALL
  SELECT acc_no, {local_day_utc7('_rowtime')}, false, txn_amt FROM txn_staged WHERE acc_no IN (SELECT account_id FROM acc_keyed)),
days AS (
  SELECT account_id, day, count(*) FILTER (WHERE change) AS change_count, count(*) FILTER (WHERE NOT change) AS txn_count, sum(txn_amt) AS txn_amount_total
  FROM moves GROUP BY ALL),
ends AS (
  SELECT account_id, {local_day_utc7('_rowtime')} AS day, CASE WHEN NOT deleted THEN account_balance END AS balance
  FROM acc_keyed QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY _rowtime DESC, _offset DESC, _partition DESC) = 1)""",
    select="""
SELECT d.account_id, d.day, o.balance AS opening_balance, c.balance AS closing_balance, change_count, txn_count, txn_amount_total
FROM days d ASOF LEFT JOIN ends o ON o.account_id = d.account_id AND o.day < d.day
ASOF LEFT JOIN ends c ON c.account_id = d.account_id AND c.day <= d.day""",
)
ACCOUNT_AVERAGE_BALANCE_SQL = with_parts(
    f"history AS ({ACCOUNT_HISTORY_SQL})",
    ACCOUNT_CHANGES,
    f"""
bounds AS (SELECT min({local_day_utc7('_rowtime')}) AS first_day, max({local_day_utc7('_rowtime')}) AS last_day FROM acc_changes),
days AS (
  SELECT CAST(d AS DATE) AS day, epoch_ms(d) - 25200000 AS start_ms, epoch_ms(d) + 61200000 AS end_ms
  FROM (SELECT unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS d FROM bounds)),
parts AS (
  SELECT account_id, day, account_balance, least(end_ms, coalesce(epoch_ms(valid_to), end_ms)) - greatest(start_ms, epoch_ms(valid_from)) AS ms
  FROM history JOIN days ON epoch_ms(valid_from) < end_ms AND (valid_to IS NULL OR epoch_ms(valid_to) > start_ms)
  WHERE account_balance IS NOT NULL)""",
    select="SELECT account_id, day, sum(account_balance * ms) / sum(ms) AS average_balance, sum(ms) AS covered_ms FROM parts GROUP BY ALL",
)


def _known_at_close(name: str, topic: str) -> str:
    """Per statement day and topic partition, the offset at which the day closed."""
    return f"""
{name} AS (
  SELECT d.day, rec_partition AS _partition, min(rec_offset) AS closed_at
  FROM (SELECT DISTINCT day FROM statements) d JOIN {topic} ON {local_day_utc7('rec_ts')} > d.day GROUP BY ALL)"""


ACCOUNT_STATEMENT_CORRECTIONS_SQL = with_parts(
    f"statements AS ({ACCOUNT_DAILY_STATEMENT_SQL})",
    TXN_PARSED,
    ACCOUNT_CHANGES,
    _known_at_close("acc_closes", "account_cdc"),
    _known_at_close("txn_closes", "txn_raw"),
    f"""
acc_known AS (
  SELECT s.account_id, s.day, {local_day_utc7('a._rowtime')} AS own_day, {{'b': CASE WHEN NOT deleted THEN account_balance END}} AS state,
         (epoch_us(_rowtime), _offset, a._partition) AS place
  FROM statements s JOIN acc_changes a ON a.account_id = s.account_id AND {local_day_utc7('a._rowtime')} <= s.day
  LEFT JOIN acc_closes c ON c.day = s.day AND c._partition = a._partition
  WHERE closed_at IS NULL OR _offset < closed_at),
acc_issued AS (
  SELECT account_id, day, arg_max(state, place) FILTER (WHERE own_day < day) AS opening, arg_max(state, place) AS closing,
         count(*) FILTER (WHERE own_day = day) AS n
  FROM acc_known GROUP BY ALL),
txn_issued AS (
  SELECT acc_no AS account_id, {local_day_utc7('_rowtime')} AS day, count(*) AS n, sum(txn_amt) AS total
  FROM txn_staged t LEFT JOIN txn_closes c ON c.day = {local_day_utc7('_rowtime')} AND c._partition = t._partition
  WHERE closed_at IS NULL OR _offset < closed_at GROUP BY 1, 2),
compared AS (
  SELECT account_id, day, a.opening.b AS issued_opening_balance, opening_balance, a.closing.b AS issued_closing_balance, closing_balance,
         coalesce(a.n, 0) AS issued_change_count, change_count, coalesce(t.n, 0) AS issued_txn_count, txn_count,
         t.total AS issued_txn_amount_total, txn_amount_total
  FROM statements LEFT JOIN acc_issued a USING (account_id, day) LEFT JOIN txn_issued t USING (account_id, day))""",
    select="""
SELECT * FROM compared
WHERE (opening_balance, closing_balance, change_count, txn_count)
  IS DISTINCT FROM (issued_opening_balance, issued_closing_balance, issued_change_count, issued_txn_count)""",
)
