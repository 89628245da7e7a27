"""Login jobs: per-user counts in tumbling, hopping and session windows,
daily counts, burst detection, pull queries on the stored window tables,
and sessions maintained over daily increments.

Every decoded login with a user id counts once, failed logins and producer
retries at other offsets included.  Window labels ``start_time`` and
``end_time`` are wall-clock ``HH:mm:ss`` at UTC+7.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import local_date
from ledgerline.operators.windows import UTC7, sessionize, window_labels, windowed_counts
from ledgerline.plans.increments import DAYS, FIRST_DAY, day_increments, increment_filter
from ledgerline.plans.sql_parts import LOGINS, hms_utc7, local_day_utc7, ts_ms, with_parts
from ledgerline.plans.store import served, write_table
from ledgerline.session import ensure_utc, new_run_dir, path_exists
from ledgerline.sources.logins import keyed_logins, logins

WINDOW = "30 seconds"
HOP = "10 seconds"
GAP_SECONDS = 30
BURST_LOGINS = 5
COUNT_COLUMNS = ["user_id", "login_count", "start_time", "end_time", "window_start", "window_end"]


def login_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded logins: user, device, status and record columns."""
    ensure_utc(spark)
    return logins(spark, tables_dir)


def _count() -> dict:
    return {"login_count": F.lit(1).cast("long")}


def once(rows: DataFrame, *cols: str) -> DataFrame:
    """The given columns with copies of a record removed (see transactions.once)."""
    return rows.select(*cols, "_partition", "_offset").distinct()


def login_windows(rows: DataFrame, slide: str | None) -> DataFrame:
    counts = windowed_counts(once(rows, "user_id", "_rowtime"), ["user_id"], "_rowtime", WINDOW, _count(), slide)
    return window_labels(counts, UTC7).select(*COUNT_COLUMNS)


def login_sessions(rows: DataFrame, measures: dict | None = None) -> DataFrame:
    """Sessions per user; copies of a record (same partition and offset) count once."""
    return sessionize(
        rows, ["user_id"], "_rowtime", GAP_SECONDS, measures or _count(), distinct_on=["_partition", "_offset"]
    )


def _keyed_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed logins with copies kept, for sessions, which drop copies themselves."""
    ensure_utc(spark)
    return keyed_logins(spark, tables_dir, distinct=False)


def logins_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_windows(_keyed_with_copies(spark, tables_dir), None)


def logins_hopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return login_windows(_keyed_with_copies(spark, tables_dir), HOP)


def logins_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins per session; a gap over 30 s starts a new session."""
    return window_labels(login_sessions(_keyed_with_copies(spark, tables_dir)), UTC7).select(*COUNT_COLUMNS)


def _exactly(status: str):
    return F.when(F.col("login_status") == F.lit(status), 1).otherwise(0).cast("long")


def failed_logins_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = once(_keyed_with_copies(spark, tables_dir).where(F.col("login_status") == F.lit("FAIL")), "user_id", "_rowtime")
    counts = windowed_counts(rows, ["user_id"], "_rowtime", WINDOW, {"fail_count": F.lit(1).cast("long")})
    return counts.select("user_id", "window_start", "window_end", "fail_count")


# Failed logins in one tumbling window that flag a user for lockout review.
FAILURE_BURST = 3


def login_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with three or more failed logins in one 30 s tumbling window."""
    return failed_logins_tumbling(spark, tables_dir).where(F.col("fail_count") >= FAILURE_BURST)


def logins_by_device_hopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = once(_keyed_with_copies(spark, tables_dir), "user_id", "device_type", "_rowtime")
    counts = windowed_counts(rows, ["user_id", "device_type"], "_rowtime", WINDOW, _count(), HOP)
    return counts.select("user_id", "device_type", "window_start", "window_end", "login_count")


def login_session_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    measures = {"login_count": F.lit(1).cast("long"), "success_count": _exactly("SUCCESS"), "fail_count": _exactly("FAIL")}
    sessions = login_sessions(_keyed_with_copies(spark, tables_dir), measures)
    return sessions.select("user_id", "window_start", "window_end", "login_count", "success_count", "fail_count")


def login_burst_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least five logins in one hopping window."""
    return (
        logins_hopping(spark, tables_dir)
        .where(F.col("login_count") >= BURST_LOGINS)
        .select("user_id", "window_start", "window_end", "login_count")
    )


def logins_daily_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        once(_keyed_with_copies(spark, tables_dir), "user_id", "_rowtime", "login_status")
        .groupBy("user_id", local_date("_rowtime", UTC7).alias("day"))
        .agg(F.count(F.lit(1)).alias("login_count"), F.sum(_exactly("FAIL")).alias("fail_count"))
    )


# So many failed logins in a row make the successful one after them suspicious.
FAILED_RUN = 3


def login_takeover_suspects(spark: SparkSession, tables_dir: str, bucket_seconds: int = 600) -> DataFrame:
    """Successful logins that directly follow three or more failed ones in their session."""
    return takeovers(_keyed_with_copies(spark, tables_dir), bucket_seconds)


def takeovers(rows: DataFrame, bucket_seconds: int) -> DataFrame:
    """Successful logins after a run of failed ones, with the run's length and start.

    A login's run is the number of failed logins before it less the number at
    the last break: a login that did not fail, or the start of a session.  Both
    only grow, so a time bucket needs two numbers from all earlier ones, taken
    from one summary row per user and bucket.  The failed logins of a run and
    the successful one after it share the number at their break, which finds
    the start of the run.
    """
    order = ["_rowtime", "_offset", "_partition"]
    bucket = F.floor(F.unix_seconds("_rowtime") / bucket_seconds)
    rows = rows.select("user_id", "device_type", "login_status", *order, bucket.alias("_b"))
    rows = rows.repartition("user_id", "_b").distinct().withColumn("fail", F.coalesce(F.col("login_status") == "FAIL", F.lit(False)))
    inside = Window.partitionBy("user_id", "_b").orderBy(*order)
    before, upto = inside.rowsBetween(Window.unboundedPreceding, -1), inside.rowsBetween(Window.unboundedPreceding, 0)
    failed = F.coalesce(F.count(F.when(F.col("fail"), True)).over(before), F.lit(0))
    gap = F.unix_micros("_rowtime") - F.unix_micros(F.lag("_rowtime").over(inside)) > GAP_SECONDS * 1_000_000
    rows = rows.withColumn("failed", failed).withColumn("starts", F.when(gap, F.col("failed"))).withColumn("breaks", F.when(~F.col("fail"), F.col("failed")))
    rows = rows.withColumn("base", F.greatest(F.max("starts").over(upto), F.max("breaks").over(before)))

    summary = rows.groupBy("user_id", "_b").agg(
        F.count(F.when(F.col("fail"), True)).alias("n"),
        F.greatest(F.max("starts"), F.max("breaks")).alias("last"),
        F.min("_rowtime").alias("first_time"),
        F.max("_rowtime").alias("last_time"),
    )
    by_user = Window.partitionBy("user_id").orderBy("_b")
    earlier = by_user.rowsBetween(Window.unboundedPreceding, -1)
    away = F.unix_micros("first_time") - F.unix_micros(F.lag("last_time").over(by_user)) > GAP_SECONDS * 1_000_000
    summary = summary.withColumn("total", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    summary = summary.withColumn("opens", F.when(F.coalesce(away, F.lit(True)), F.col("total")))
    carried = F.greatest(F.col("opens"), F.max(F.greatest(F.col("opens"), F.col("total") + F.col("last"))).over(earlier))
    carry = summary.select("user_id", "_b", "total", carried.alias("carried")).repartition("user_id", "_b")

    placed = rows.join(carry, ["user_id", "_b"]).withColumn("base", F.greatest("carried", F.col("total") + F.col("base")))
    length = F.col("total") + F.col("failed") - F.col("base")
    suspect = (F.col("login_status") == "SUCCESS") & (length >= FAILED_RUN)
    found = F.when(suspect, F.struct("device_type", "_partition", "_offset", "_rowtime"))
    runs = placed.where(F.col("fail") | suspect).groupBy("user_id", "base").agg(
        F.count(F.when(F.col("fail"), True)).alias("fail_count"),
        F.min(F.when(F.col("fail"), F.col("_rowtime"))).alias("first_fail_time"),
        F.max(found).alias("login"),
    )
    return runs.where(F.col("login").isNotNull()).select(
        "user_id", "login.device_type", "fail_count", "first_fail_time", "login._partition", "login._offset", "login._rowtime"
    )


# Users looked up by the pull queries.
PULL_USER = "USER000000001"
PULL_SESSION_USER = "USER000100000"


def _pull(spark: SparkSession, tables_dir: str, build, user_id: str) -> DataFrame:
    """One user's rows of a login table, from the stored table."""
    ensure_utc(spark)
    store = served(spark, build.__name__, "user_id", build, tables_dir, "login_events")
    return store.pull(build.__name__, "user_id", user_id).select(*COUNT_COLUMNS)


def login_windows_pull_by_user(spark: SparkSession, tables_dir: str, user_id: str = PULL_USER) -> DataFrame:
    return _pull(spark, tables_dir, logins_tumbling, user_id)


def login_hopping_pull_by_user(spark: SparkSession, tables_dir: str, user_id: str = PULL_USER) -> DataFrame:
    return _pull(spark, tables_dir, logins_hopping, user_id)


def login_session_pull_by_user(spark: SparkSession, tables_dir: str, user_id: str = PULL_SESSION_USER) -> DataFrame:
    return _pull(spark, tables_dir, logins_session, user_id)


def merge_sessions(stored: DataFrame | None, new_logins: DataFrame) -> DataFrame:
    """Fold new logins into stored sessions.

    Stored sessions enter as intervals with their counts, new logins as
    points with count 1; sessionizing the union extends sessions that a new
    login touches and merges two sessions a login joins, summing counts.
    """
    points = new_logins.select(
        "user_id",
        F.col("_rowtime").alias("window_start"),
        F.col("_rowtime").alias("window_end"),
        F.lit(1).cast("long").alias("login_count"),
        "_partition",
        "_offset",
    )
    if stored is not None:
        kept = stored.select(
            "user_id",
            "window_start",
            "window_end",
            "login_count",
            F.lit(None).cast("int").alias("_partition"),
            F.lit(None).cast("long").alias("_offset"),
        )
        points = kept.unionByName(points)
    return sessionize(
        points,
        ["user_id"],
        "window_start",
        GAP_SECONDS,
        {"login_count": F.col("login_count")},
        end="window_end",
        distinct_on=["_partition", "_offset"],
    )


def logins_session_incremental(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, first_day: str = FIRST_DAY, days: int = DAYS
) -> DataFrame:
    """Sessions maintained over daily increments of record time.

    After each day the stored table is split in two: sessions that ended
    more than one gap before the next day can never change again and are
    written once to ``day=<n>/closed``; the rest, the open frontier, goes to
    ``day=<n>/open`` and is the only stored part the next increment reads.
    Each day therefore re-sessionizes one day of logins plus a few open
    sessions, not all history.  The table after day n is every closed part
    up to n plus the open part of n.  A rerun with the same ``state_dir``
    resumes after the last completed day (the open part is written last).
    """
    rows = _keyed_with_copies(spark, tables_dir)
    root = state_dir or new_run_dir(spark, "login_sessions_incremental")
    cal = day_increments(first_day, days)
    gap = F.expr(f"INTERVAL {GAP_SECONDS} SECONDS")
    for i in range(days):
        path = f"{root}/day={i}"
        if path_exists(spark, f"{path}/open/_SUCCESS"):
            continue
        frontier = spark.read.parquet(f"{root}/day={i - 1}/open") if i > 0 else None
        merged = merge_sessions(frontier, rows.where(increment_filter("_rowtime", cal, i)))
        next_day = cal[i] + dt.timedelta(days=1)
        final = F.col("window_end") < F.lit(next_day).cast("timestamp") - gap
        write_table(merged.where(final), f"{path}/closed")
        write_table(merged.where(~final), f"{path}/open")
    parts = [f"{root}/day={i}/closed" for i in range(days)] + [f"{root}/day={days - 1}/open"]
    return window_labels(spark.read.parquet(*parts), UTC7).select(*COUNT_COLUMNS)


# Reference SQL (DuckDB) stating what each job returns; see plans.sql_parts.
_TUMBLE = "SELECT *, (t_ms // 30000) * 30000 AS ws FROM keyed_logins"
_HOP = "SELECT *, (t_ms // 10000) * 10000 - k * 10000 AS ws FROM keyed_logins, (SELECT unnest([0, 1, 2]) AS k)"
_COUNTS = f"""
SELECT user_id, count(*) AS login_count, {hms_utc7('ws')} AS start_time, {hms_utc7('ws + 30000')} AS end_time,
       {ts_ms('ws')} AS window_start, {ts_ms('ws + 30000')} AS window_end
FROM ({{rows}}) GROUP BY user_id, ws"""
_SESSION_RUNS = r"""
gaps AS (
  SELECT user_id, login_status, epoch_us(_rowtime) AS t,
         CASE WHEN epoch_us(_rowtime) - lag(epoch_us(_rowtime)) OVER w <= 30000000 THEN 0 ELSE 1 END AS starts
  FROM keyed_logins WINDOW w AS (PARTITION BY user_id ORDER BY _rowtime)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t, starts DESC ROWS UNBOUNDED PRECEDING) AS sid FROM gaps),
sessions AS (
  SELECT user_id, min(t) // 1000 AS s_ms, max(t) // 1000 AS e_ms, min(t) AS s_us, max(t) AS e_us, count(*) AS login_count,
         count(*) FILTER (WHERE login_status = 'SUCCESS') AS success_count,
         count(*) FILTER (WHERE login_status = 'FAIL') AS fail_count
  FROM runs GROUP BY user_id, sid)
"""
_SESSION_SELECT = f"""
SELECT user_id, login_count, {hms_utc7('s_ms')} AS start_time, {hms_utc7('e_ms')} AS end_time,
       timezone('UTC', make_timestamp(s_us)) AS window_start, timezone('UTC', make_timestamp(e_us)) AS window_end
FROM sessions"""

LOGIN_DECODE_SQL = with_parts(LOGINS, select="SELECT user_id, device_type, login_status, _rowtime, _partition, _offset FROM logins")
LOGINS_TUMBLING_SQL = with_parts(LOGINS, select=_COUNTS.format(rows=_TUMBLE))
LOGINS_HOPPING_SQL = with_parts(LOGINS, select=_COUNTS.format(rows=_HOP))
LOGINS_SESSION_SQL = with_parts(LOGINS, _SESSION_RUNS, select=_SESSION_SELECT)
LOGINS_SESSION_INCREMENTAL_SQL = LOGINS_SESSION_SQL
FAILED_LOGINS_TUMBLING_SQL = with_parts(
    LOGINS,
    select=f"""
SELECT user_id, {ts_ms('ws')} AS window_start, {ts_ms('ws + 30000')} AS window_end, count(*) AS fail_count
FROM ({_TUMBLE} WHERE login_status = 'FAIL') GROUP BY user_id, ws""",
)
LOGIN_FAILURE_BURSTS_SQL = with_parts(
    LOGINS,
    select=f"""
SELECT user_id, {ts_ms('ws')} AS window_start, {ts_ms('ws + 30000')} AS window_end, count(*) AS fail_count
FROM ({_TUMBLE} WHERE login_status = 'FAIL') GROUP BY user_id, ws HAVING count(*) >= 3""",
)
LOGINS_BY_DEVICE_HOPPING_SQL = with_parts(
    LOGINS,
    select=f"""
SELECT user_id, device_type, {ts_ms('ws')} AS window_start, {ts_ms('ws + 30000')} AS window_end, count(*) AS login_count
FROM ({_HOP}) GROUP BY user_id, device_type, ws""",
)
LOGIN_SESSION_FAILURES_SQL = with_parts(
    LOGINS,
    _SESSION_RUNS,
    select="""
SELECT user_id, timezone('UTC', make_timestamp(s_us)) AS window_start, timezone('UTC', make_timestamp(e_us)) AS window_end,
       login_count, success_count, fail_count
FROM sessions""",
)
LOGIN_BURST_USERS_SQL = with_parts(
    LOGINS,
    select=f"""
SELECT user_id, window_start, window_end, login_count FROM ({_COUNTS.format(rows=_HOP)}) WHERE login_count >= 5""",
)
LOGINS_DAILY_PER_USER_SQL = with_parts(
    LOGINS,
    select=f"""
SELECT user_id, {local_day_utc7('_rowtime')} AS day, count(*) AS login_count,
       count(*) FILTER (WHERE login_status = 'FAIL') AS fail_count
FROM keyed_logins GROUP BY ALL""",
)
LOGIN_WINDOWS_PULL_BY_USER_SQL = with_parts(
    LOGINS, select=f"SELECT * FROM ({_COUNTS.format(rows=_TUMBLE)}) WHERE user_id = 'USER000000001'"
)
LOGIN_HOPPING_PULL_BY_USER_SQL = with_parts(
    LOGINS, select=f"SELECT * FROM ({_COUNTS.format(rows=_HOP)}) WHERE user_id = 'USER000000001'"
)
LOGIN_SESSION_PULL_BY_USER_SQL = with_parts(
    LOGINS, _SESSION_RUNS, select=f"SELECT * FROM ({_SESSION_SELECT}) WHERE user_id = 'USER000100000'"
)
LOGIN_TAKEOVER_SUSPECTS_SQL = with_parts(
    LOGINS,
    """
ordered AS (
  SELECT *, row_number() OVER w AS i, coalesce(epoch_us(_rowtime) - lag(epoch_us(_rowtime)) OVER w > 30000000, true) AS starts
  FROM keyed_logins WINDOW w AS (PARTITION BY user_id ORDER BY _rowtime, _offset, _partition)),
broken AS (
  SELECT *, greatest(
      max(CASE WHEN starts THEN i - 1 END) OVER (PARTITION BY user_id ORDER BY i),
      max(CASE WHEN login_status IS DISTINCT FROM 'FAIL' THEN i END) OVER (PARTITION BY user_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) AS break_at
  FROM ordered)""",
    select="""
SELECT s.user_id, s.device_type, s.i - 1 - s.break_at AS fail_count, f._rowtime AS first_fail_time, s._partition, s._offset, s._rowtime
FROM broken s JOIN ordered f ON f.user_id = s.user_id AND f.i = s.break_at + 1
WHERE s.login_status = 'SUCCESS' AND s.i - 1 - s.break_at >= 3""",
)
