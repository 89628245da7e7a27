"""Stream-stream, stream-table and table-table joins.

* :func:`interval_join` pairs rows of two streams whose keys are equal and
  whose times are at most ``within`` apart (bounds inclusive).
* :func:`as_of_join` gives each event the table row current at its time.
* :func:`table_join` joins two keyed tables (one row per key each).

Both time-based joins add a time bucket to the join key.  A key that holds
a large share of all rows is then spread over many (key, bucket) tasks, each
bounded by the bucket length, instead of landing in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "right", "full")


def _micros(seconds: float) -> int:
    return int(round(seconds * 1_000_000))


def _bucket(time: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(width_us))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    within_seconds: float,
    how: str = "inner",
    bucket_seconds: float | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Rows pair when keys are equal and times are within ``within`` either way.

    Each pair is one output row; ``left``/``right``/``full`` add one row per
    record without any partner, with the other side's columns NULL.  NULL
    keys never pair.  Column names of the two sides must be distinct.

    The join key is (key, bucket) with buckets ``bucket_seconds`` wide
    (default ``within``).  One side is copied into the neighbouring buckets
    it can reach, so every pair is found exactly once in one bucket.

    ``drop_copies`` removes rows equal in every column (records delivered
    twice) on each side after it is partitioned by (key, bucket) for the
    join, so no shuffle is spent on copies alone.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    if within_seconds is None:
        raise ValueError("a stream-stream join needs a time bound")
    width = _micros(bucket_seconds or within_seconds)
    reach = math.ceil(_micros(within_seconds) / width)
    within = F.expr(f"INTERVAL {_micros(within_seconds)} MICROSECONDS")

    def placed(df: DataFrame, name: str) -> DataFrame:
        if not drop_copies:
            return df
        key = left_key if name == "_lb" else right_key
        return df.repartition(F.col(key), F.col(name)).distinct()

    def own(df: DataFrame, time: str, name: str) -> DataFrame:
        return placed(df.withColumn(name, _bucket(F.col(time), width)), name)

    def spread(df: DataFrame, time: str, name: str) -> DataFrame:
        b = _bucket(F.col(time), width)
        return placed(df.withColumn(name, F.explode(F.sequence(b - reach, b + reach))), name)

    band = (F.col(right_time) >= F.col(left_time) - within) & (F.col(right_time) <= F.col(left_time) + within)
    keys = F.col(left_key) == F.col(right_key)

    if how in ("inner", "right"):
        l, r = spread(left, left_time, "_lb"), own(right, right_time, "_rb")
        return l.join(r, keys & (F.col("_lb") == F.col("_rb")) & band, how).drop("_lb", "_rb")
    l, r = own(left, left_time, "_lb"), spread(right, right_time, "_rb")
    left_rows = l.join(r, keys & (F.col("_lb") == F.col("_rb")) & band, "left").drop("_lb", "_rb")
    if how == "left":
        return left_rows
    # full: the left join plus the right rows a right join leaves unpaired.
    # Both are outer joins, which streaming queries also support.
    ls = spread(left.withColumn("_lhit", F.lit(True)), left_time, "_lb")
    ro = own(right, right_time, "_rb")
    lonely = (
        ls.join(ro, keys & (F.col("_lb") == F.col("_rb")) & band, "right")
        .where(F.col("_lhit").isNull())
        .drop("_lb", "_rb", "_lhit")
    )
    return left_rows.unionByName(lonely)


def as_of_join(
    events: DataFrame,
    table: DataFrame,
    event_key: str,
    table_key: str,
    event_time: str,
    table_time: str,
    table_order: str,
    table_columns: list[str],
    bucket_seconds: float = 60,
    distinct_on: list[str] | None = None,
) -> DataFrame:
    """Attach to every event the table record current at the event's time.

    The current record is the one with the greatest ``(table_time,
    table_order)`` among records of the same key at or before the event's
    time (a record in the same instant is seen).  Adds ``_match``: a struct
    of ``table_columns`` or NULL when there is none, and ``_key_known``:
    whether the key has any table record at all, at any time.  The event
    row count is unchanged, except that events equal in ``distinct_on``
    (copies of one record) come out once: they are dropped inside the
    ordered window, with no shuffle of their own.  Copies among the table
    records change nothing.

    Plan: per (key, bucket), the last table record of the bucket is a
    partial aggregate.  A window over these per-key summaries carries the
    latest earlier record into each bucket holding events.  Events, table
    records and the carried record are then ordered inside their (key,
    bucket) and the last record is carried forward to each event.
    """
    width = _micros(bucket_seconds)
    ev_cols = events.columns
    ident = F.struct(*[F.col(c) for c in distinct_on]) if distinct_on else F.lit(None).cast("int")
    ev = events.select(
        F.col(event_key).alias("_k"),
        _bucket(F.col(event_time), width).alias("_b"),
        F.col(event_time).alias("_t"),
        F.lit(None).cast("long").alias("_o"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_ev"),
        ident.alias("_id"),
    )
    id_type = ev.schema["_id"].dataType
    tb = table.where(F.col(table_key).isNotNull()).select(
        F.col(table_key).alias("_k"),
        _bucket(F.col(table_time), width).alias("_b"),
        F.col(table_time).alias("_t"),
        F.col(table_order).cast("long").alias("_o"),
        F.struct(*[F.col(c) for c in table_columns]).alias("_row"),
    )
    # Last table record per (key, bucket), and the buckets that hold events:
    # both aggregated before their shuffle, so they move little data.
    last_in_bucket = tb.groupBy("_k", "_b").agg(
        F.max_by("_row", F.struct("_t", "_o")).alias("_row"), F.lit(1).alias("_has")
    )
    event_buckets = ev.groupBy("_k", "_b").agg(F.lit(None).cast(tb.schema["_row"].dataType).alias("_row"), F.lit(0).alias("_has"))
    # Events and table records are each shuffled once, by (key, bucket), and
    # the carried records join them in that partitioning.
    ev = ev.repartition("_k", "_b")
    tb = tb.repartition("_k", "_b")
    per_key = Window.partitionBy("_k")
    earlier = per_key.orderBy("_b", "_has").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        last_in_bucket.unionByName(event_buckets)
        .select(
            "_k",
            "_b",
            "_has",
            F.last("_row", ignorenulls=True).over(earlier).alias("_row"),
            (F.max("_has").over(per_key) == 1).alias("_known"),
        )
        .where(F.col("_has") == 0)
        .select(
            "_k",
            "_b",
            F.lit(None).cast("timestamp").alias("_t"),
            F.lit(None).cast("long").alias("_o"),
            F.lit(-1).alias("_side"),
            "_row",
            "_known",
        )
        .repartition("_k", "_b")
    )

    ev_type = ev.schema["_ev"].dataType
    rows = (
        tb.select("_k", "_b", "_t", "_o", F.lit(0).alias("_side"), "_row", F.lit(None).cast("boolean").alias("_known"))
        .unionByName(carried)
        .withColumn("_ev", F.lit(None).cast(ev_type))
        .withColumn("_id", F.lit(None).cast(id_type))
        .unionByName(
            ev.select(
                "_k",
                "_b",
                "_t",
                "_o",
                "_side",
                F.lit(None).cast(tb.schema["_row"].dataType).alias("_row"),
                F.lit(None).cast("boolean").alias("_known"),
                "_ev",
                "_id",
            )
        )
    )
    # Carried record first, then by time; a table record precedes an event
    # of the same instant, and later log positions win ties.
    upto = (
        Window.partitionBy("_k", "_b")
        .orderBy(F.when(F.col("_side") == -1, 0).otherwise(1), "_t", "_side", "_o", "_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ordered = Window.partitionBy("_k", "_b").orderBy(
        F.when(F.col("_side") == -1, 0).otherwise(1), "_t", "_side", "_o", "_id"
    )
    copy = F.lit(False)
    if distinct_on:
        copy = F.coalesce(
            (F.lag("_side").over(ordered) == 1) & (F.lag("_id").over(ordered) == F.col("_id")), F.lit(False)
        )
    matched = rows.select(
        "_side",
        "_ev",
        F.last("_row", ignorenulls=True).over(upto).alias("_match"),
        F.coalesce(F.max("_known").over(upto), F.lit(False)).alias("_key_known"),
        copy.alias("_copy"),
    ).where((F.col("_side") == 1) & ~F.col("_copy"))
    return matched.select(*[F.col(f"_ev.{c}").alias(c) for c in ev_cols], "_match", "_key_known")


def table_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
) -> DataFrame:
    """Join two tables with one row per key; adds ``_key`` (either side's key).

    ``_key`` is the left key when present, else the right key, so rows of
    keys missing on one side never collapse into one NULL key.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    joined = left.join(right, F.col(left_key) == F.col(right_key), how)
    return joined.withColumn("_key", F.coalesce(F.col(left_key), F.col(right_key)))


JOIN_KINDS = ("stream_stream", "stream_table", "table_table")


def join(
    left: DataFrame,
    right: DataFrame,
    kind: str,
    how: str,
    left_key: str,
    right_key: str,
    within_seconds: float | None = None,
    times: tuple[str, str] | None = None,
    table_order: str | None = None,
    table_columns: list[str] | None = None,
) -> DataFrame:
    """One entry point for the three join kinds, rejecting the ones that have
    no meaning.

    * ``stream_stream`` needs ``within_seconds`` and ``times``; any join type.
    * ``stream_table`` is an as-of lookup: ``left`` or ``inner`` only, no
      time bound; ``table_order`` and ``table_columns`` describe the table.
    * ``table_table`` joins current rows: any join type, no time bound.
    """
    if kind not in JOIN_KINDS:
        raise ValueError(f"join kind must be one of {JOIN_KINDS}")
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}")
    if kind == "stream_stream":
        if within_seconds is None or times is None:
            raise ValueError("a stream-stream join needs a time bound")
        return interval_join(left, right, left_key, right_key, times[0], times[1], within_seconds, how)
    if within_seconds is not None:
        raise ValueError(f"a {kind.replace('_', '-')} join takes no time bound")
    if kind == "stream_table":
        if how not in ("left", "inner"):
            raise ValueError("a stream-table join is a left or inner lookup")
        if times is None or table_order is None or table_columns is None:
            raise ValueError("a stream-table join needs times, the table order and its columns")
        matched = as_of_join(left, right, left_key, right_key, times[0], times[1], table_order, table_columns)
        return matched.where(F.col("_match").isNotNull()) if how == "inner" else matched
    return table_join(left, right, left_key, right_key, how)
