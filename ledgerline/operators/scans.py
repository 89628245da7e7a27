"""Ordered scans along a log: running maxima, running totals and the previous record.

A window over a whole topic partition, or over all records of a hot key,
would run in one task.  These scans cut the log into blocks of offsets, scan
each block in its own task, and carry the state of earlier blocks in from a
small per-block summary.  Blocks are sized from the data so that each holds
about ``rows_per_block`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def offset_blocks(
    df: DataFrame, partition: str, offset: str, rows_per_block: int, blocks_per_partition: int | None = None
) -> DataFrame:
    """Add ``_blk``: a block number rising with the offset inside each partition.

    Blocks split each partition's offset range evenly into as many parts as
    ``rows / rows_per_block`` (or exactly ``blocks_per_partition``).  The
    range summary has one row per topic partition and is broadcast.
    """
    stats = df.groupBy(partition).agg(
        F.min(offset).alias("_lo"),
        F.max(offset).alias("_hi"),
        F.count(F.lit(1)).alias("_n"),
    )
    if blocks_per_partition:
        blocks = F.lit(blocks_per_partition)
    else:
        blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_block)))
    stats = stats.select(
        partition,
        "_lo",
        F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / blocks)).cast("long").alias("_width"),
    )
    return (
        df.join(F.broadcast(stats), partition)
        .withColumn("_blk", F.floor((F.col(offset) - F.col("_lo")) / F.col("_width")))
        .drop("_lo", "_width")
    )


def running_max_before(
    df: DataFrame,
    partition: str,
    offset: str,
    value: str,
    out: str,
    rows_per_block: int = 1_000_000,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same partition
    with a smaller offset (NULL for the first).

    Rows with the same partition and offset are copies of one record: one of
    them is kept, dropped inside the block scan where copies are adjacent."""
    blocked = offset_blocks(df, partition, offset, rows_per_block)
    cols = df.columns
    per_block = blocked.groupBy(partition, "_blk").agg(F.max(value).alias("_bmax"))
    blocked = blocked.repartition(partition, "_blk")
    earlier = Window.partitionBy(partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(
        partition,
        "_blk",
        F.max("_bmax").over(earlier).alias("_v"),
        F.lit(True).alias("_carry"),
        F.lit(None).cast(df.schema[offset].dataType).alias("_ord"),
        F.lit(None).cast(df.select(F.struct(*cols)).schema[0].dataType).alias("_row"),
    ).repartition(partition, "_blk")
    rows = blocked.select(
        partition,
        "_blk",
        F.col(value).alias("_v"),
        F.lit(False).alias("_carry"),
        F.col(offset).alias("_ord"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
    )
    before = (
        Window.partitionBy(partition, "_blk")
        .orderBy(F.col("_carry").desc(), "_ord")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ordered = Window.partitionBy(partition, "_blk").orderBy(F.col("_carry").desc(), "_ord")
    copy = F.coalesce(F.lag("_ord").over(ordered) == F.col("_ord"), F.lit(False))
    return (
        rows.unionByName(carry)
        .select("_carry", "_row", F.max("_v").over(before).alias(out), copy.alias("_copy"))
        .where(~F.col("_carry") & ~F.col("_copy"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols], out)
    )


def running_total(df: DataFrame, keys: list[str], time: str, value: str, out: str, block_seconds: int = 3600) -> DataFrame:
    """Add ``out``: the total of ``value`` over all rows of the key up to and including this row's time.

    Keys must not be NULL.  Rows are totalled inside blocks of time, and the
    total of earlier blocks is added, so a hot key is spread over many tasks.
    Use decimals where the total must be exact.
    """
    blocked = df.withColumn("_blk", F.floor(F.unix_micros(time) / F.lit(block_seconds * 1_000_000)))
    per_block = blocked.groupBy(*keys, "_blk").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, "_blk", F.sum("_sum").over(earlier).alias("_carried"))
    # Without explicit rows the frame takes in all rows of the same time.
    upto = Window.partitionBy(*keys, "_blk").orderBy(time)
    inside = blocked.withColumn("_inside", F.sum(value).over(upto))
    total = F.coalesce(F.col("_carried") + F.col("_inside"), F.col("_inside"))
    return inside.join(carried, [*keys, "_blk"]).select(*df.columns, total.alias(out))


def previous_value(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    out: str,
    block: str,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key by ``order``,
    and ``<out>_exists``: whether there is a previous row at all.

    ``block`` must never decrease along ``order`` (an offset block, say).
    The previous row is found inside the block, or carried in from the last
    row of the key's latest earlier block through a per-block summary.
    With ``drop_copies``, rows equal in ``order`` are copies of one record
    and come out once; they are dropped inside the ordered block window.
    """
    cols = df.columns
    row_type = df.select(F.struct(*cols)).schema[0].dataType
    ordering = F.struct(*[F.col(c) for c in order])
    per_block = df.groupBy(*keys, block).agg(F.max_by(F.col(value), ordering).alias("_last"))
    df = df.repartition(*keys, block)
    by_block = Window.partitionBy(*keys).orderBy(block)
    carry = (
        per_block.select(
            *keys,
            block,
            F.lag("_last").over(by_block).alias("_v"),
            F.lag(block).over(by_block).isNotNull().alias("_has"),
        )
        .where(F.col("_has"))
        .select(
            *keys,
            block,
            "_v",
            F.lit(True).alias("_carry"),
            F.lit(None).cast(row_type).alias("_row"),
            *[F.lit(None).cast(df.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(order)],
        )
        .repartition(*keys, block)
    )
    rows = df.select(
        *keys,
        block,
        F.col(value).alias("_v"),
        F.lit(False).alias("_carry"),
        F.struct(*[F.col(c) for c in cols]).alias("_row"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
    )
    in_block = Window.partitionBy(*keys, block).orderBy(
        F.col("_carry").desc(), *[F.col(f"_o{i}") for i in range(len(order))]
    )
    copy = F.lit(False)
    if drop_copies:
        same = [F.lag(f"_o{i}").over(in_block) == F.col(f"_o{i}") for i in range(len(order))]
        copy = F.coalesce(_all(same), F.lit(False))
    return (
        rows.unionByName(carry)
        .select(
            "_carry",
            "_row",
            F.lag("_v").over(in_block).alias(out),
            F.lag(F.lit(True)).over(in_block).isNotNull().alias(f"{out}_exists"),
            copy.alias("_copy"),
        )
        .where(~F.col("_carry") & ~F.col("_copy"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols], out, f"{out}_exists")
    )


def _all(conditions: list):
    result = conditions[0]
    for c in conditions[1:]:
        result = result & c
    return result
