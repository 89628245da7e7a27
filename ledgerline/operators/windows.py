"""Tumbling, hopping and session windows over record time.

Tumbling and hopping windows are plain aggregations keyed by the window,
partially aggregated before the shuffle, so a hot key is no problem.

Sessions are the hard case.  Spark's ``session_window`` sorts all of a
key's rows in one task, and its window end is the last event plus the gap.
:func:`sessionize` instead splits every key's time line into short buckets
and works in three cheap steps:

1. per key and bucket, the latest end seen so far (a small summary);
2. inside each (key, bucket) - bounded by the bucket length, however hot
   the key - mark rows that start a session and label the runs between
   them, then aggregate each run partially;
3. resolve runs that continue a session from an earlier bucket with a
   window over the run summaries, whose size per key is bounded by the
   number of sessions plus buckets (a week has at most 20,160 sessions of
   30 s), then add up the runs per session.

Input rows can also be intervals (stored sessions), which is how a stored
session table absorbs a new increment and merges sessions across it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.time import format_in_zone

UTC7 = "+07:00"


def _seconds(text: int | float) -> int:
    return int(round(float(text) * 1_000_000))


def windowed_counts(
    df: DataFrame,
    keys: list[str],
    time: str,
    size: str,
    measures: dict[str, Column],
    slide: str | None = None,
) -> DataFrame:
    """Tumbling (``slide`` None) or hopping windows ``[start, start + size)``.

    Windows are aligned to the epoch; a row exactly at a window's end
    belongs to the next one.  ``measures`` are summed per window.
    """
    win = F.window(time, size, slide) if slide else F.window(time, size)
    aggs = [F.sum(m).alias(name) for name, m in measures.items()]
    return (
        df.groupBy(*keys, win.alias("_win"))
        .agg(*aggs)
        .select(
            *keys,
            F.col("_win.start").alias("window_start"),
            F.col("_win.end").alias("window_end"),
            *measures.keys(),
        )
    )


def window_labels(df: DataFrame, zone: str = UTC7, pattern: str = "HH:mm:ss") -> DataFrame:
    """Add ``start_time`` and ``end_time``: the bounds as wall-clock text."""
    return df.withColumn("start_time", format_in_zone("window_start", pattern, zone)).withColumn(
        "end_time", format_in_zone("window_end", pattern, zone)
    )


def sessionize(
    df: DataFrame,
    keys: list[str],
    time: str,
    gap_seconds: float,
    measures: dict[str, Column],
    end: str | None = None,
    bucket_seconds: float = 60,
    distinct_on: list[str] | None = None,
) -> DataFrame:
    """Sessions per key: maximal runs whose consecutive rows are at most ``gap`` apart.

    A gap of exactly ``gap_seconds`` stays inside a session.  ``window_start``
    is the first row's time and ``window_end`` the last row's time (or the
    greatest ``end`` when rows are intervals); no gap is added.  ``measures``
    must be additive (counts, sums): they are summed per run, then per session.

    ``distinct_on`` names columns that identify a row: rows equal in them
    (and in key and time) count once.  They are dropped inside the bucket
    window, where such copies sit next to each other, so the input needs no
    shuffle of its own to remove them.
    """
    gap = _seconds(gap_seconds)
    width = _seconds(bucket_seconds)
    start_us = F.unix_micros(F.col(time))
    end_us = F.unix_micros(F.col(end)) if end else start_us
    ident = F.struct(*[F.col(c) for c in distinct_on]) if distinct_on else F.lit(None).cast("int")
    rows = df.select(
        *keys,
        start_us.alias("_s"),
        end_us.alias("_e"),
        *[m.alias(n) for n, m in measures.items()],
        ident.alias("_id"),
    ).withColumn("_b", F.floor(F.col("_s") / F.lit(width)))
    id_type = rows.schema["_id"].dataType

    # 1. Latest end over all earlier buckets of the key.  The summary is
    # aggregated before its shuffle, so it moves one row per task and bucket.
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max("_e").alias("_bmax"))
    # The rows themselves are shuffled once, by (key, bucket); the carried
    # rows join them in the same partitioning, so the union needs no shuffle.
    rows = rows.repartition(*keys, "_b")
    by_key = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        *keys,
        "_b",
        F.lit(None).cast("long").alias("_s"),
        F.max("_bmax").over(by_key).alias("_e"),
        *[F.lit(None).cast(df.select(m).schema[0].dataType).alias(n) for n, m in measures.items()],
        F.lit(None).cast(id_type).alias("_id"),
        F.lit(True).alias("_carry"),
    ).repartition(*keys, "_b")

    # 2. Inside each (key, bucket): session starts and runs.
    both = rows.withColumn("_carry", F.lit(False)).unionByName(carry)
    in_bucket = Window.partitionBy(*keys, "_b").orderBy(F.col("_carry").desc(), F.col("_s"), F.col("_id"))
    prev_end = F.max("_e").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    marked = both.withColumn("_prev", prev_end).withColumn(
        "_starts", F.col("_prev").isNull() | ((F.col("_s") - F.col("_prev")) > F.lit(gap))
    )
    run = F.max(F.when(F.col("_starts"), F.col("_s"))).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_row = F.lit(False)
    if distinct_on:
        prev = F.lag("_id").over(in_bucket)
        same_row = F.coalesce((prev == F.col("_id")) & (F.lag("_s").over(in_bucket) == F.col("_s")), F.lit(False))
    runs = (
        marked.withColumn("_run", run)
        .withColumn("_copy", same_row)
        .where(~F.col("_carry") & ~F.col("_copy"))
        .groupBy(*keys, "_b", "_run")
        .agg(F.max("_e").alias("_e"), *[F.sum(n).alias(n) for n in measures])
    )

    # 3. A run with no start of its own continues the last session before it.
    by_run = (
        Window.partitionBy(*keys)
        .orderBy(F.col("_b"), F.col("_run").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sessions = (
        runs.withColumn("_start", F.last("_run", ignorenulls=True).over(by_run))
        .groupBy(*keys, "_start")
        .agg(F.max("_e").alias("_end"), *[F.sum(n).alias(n) for n in measures])
    )
    return sessions.select(
        *keys,
        F.timestamp_micros("_start").alias("window_start"),
        F.timestamp_micros("_end").alias("window_end"),
        *measures.keys(),
    )
