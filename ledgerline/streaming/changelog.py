"""Materialized tables kept by streaming queries.

An update-mode aggregate emits, per micro-batch, the new row of every key
it changed.  ``foreachBatch`` writes those rows into the folder of that
batch id (overwriting it), so a retried batch replaces its own output and
nothing is written twice.  Readers fold the changelog: the last change per
key by batch id is the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.changelog import latest_row

BATCH = "_batch_id"


def batch_writer(out_dir: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out_dir}/{BATCH}={batch_id}"
        )

    return write


def start_changelog(
    updates: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Run an update-mode result into a changelog folder."""
    writer = updates.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir, prepare))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_changelog(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


def fold_changelog(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The table a changelog describes: the last change per key by batch id."""
    values = [c for c in changelog.columns if c not in keys and c != BATCH]
    return latest_row(changelog, keys, [BATCH], values)
