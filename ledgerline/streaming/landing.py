"""Landing a stored topic dump as a folder of files in arrival order.

A Structured Streaming file source follows a folder and takes new files in
order of modification time.  To replay a stored dump as a live topic, its
records are cut into chunks of consecutive offsets (offset order is arrival
order within a partition) and each chunk is appended as its own files.
:func:`replay` lets a query take in each chunk before the next one lands, so
that a chunk is one micro-batch however many files it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.scans import offset_blocks
from ledgerline.sources.topics import read_records, table_path


def _landings(records: DataFrame, out_dir: str, chunks: int) -> Iterator[str]:
    """Append the records to ``out_dir`` as ``chunks`` arrival-ordered folders, one with each step."""
    blocked = offset_blocks(records, "rec_partition", "rec_offset", 1, blocks_per_partition=chunks)
    for i in range(chunks):
        path = f"{out_dir}/chunk={i:05d}"
        part = blocked.where(F.col("_blk") == i) if i < chunks - 1 else blocked.where(F.col("_blk") >= i)
        part.drop("_blk").write.mode("overwrite").parquet(path)
        yield path


def land_in_arrival_order(records: DataFrame, out_dir: str, chunks: int) -> list[str]:
    """Append the records to ``out_dir`` as ``chunks`` arrival-ordered folders.

    Returns the folders written, oldest first.  Each chunk is a separate
    write so that file modification times follow arrival order.
    """
    return list(_landings(records, out_dir, chunks))


def land_topic(spark: SparkSession, tables_dir: str, name: str, schema: StructType, out_dir: str, chunks: int) -> str:
    """Land one stored topic dump under ``out_dir/name`` and return that folder."""
    folder = f"{out_dir}/{name}"
    land_in_arrival_order(read_records(spark, table_path(tables_dir, name), schema), folder, chunks)
    return folder


def replay(
    spark: SparkSession, tables_dir: str, topics: dict[str, StructType], out_dir: str, chunks: int, start: Callable[[dict[str, str]], StreamingQuery]
) -> None:
    """Land stored topics chunk by chunk, and run a query over each chunk as it arrives.

    ``start`` gets the topic folders under ``out_dir`` by name and starts the
    query for what is there; its checkpoint lets it go on with the next chunk.
    """
    folders = {name: f"{out_dir}/{name}" for name in topics}
    landings = [_landings(read_records(spark, table_path(tables_dir, name), schema), folders[name], chunks) for name, schema in topics.items()]
    for _ in zip(*landings):
        query = start(folders)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
