"""Stored tables that change in place, a few buckets at a time.

The rows of a table lie in numbered buckets.  A change writes new files for
the buckets it touches, in a folder of its own, and leaves the files of all
others alone.  A small pointer file then names, for every table and bucket,
the folder that is current, so readers go from the old state to the new one
at once, and a change that fails halfway leaves the old state.  One pointer
covers all tables under a root: they always agree with each other.
"""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "_bucket"
#: Parts that the keys are hashed into; a table with a time has as many for each day.
HASHES = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    path, fs = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def _read_text(spark: SparkSession, file: str) -> str:
    path, fs = _fs(spark, file)
    stream = fs.open(path)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small file that appears whole or not at all."""
    part, fs = _fs(spark, f"{file}.part")
    stream = fs.create(part, True)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.rename(part, _fs(spark, file)[0]):
        raise FileExistsError(file)


def hash_part(key: Column) -> Column:
    """The part that rows of a key belong to; equal keys share one."""
    return F.pmod(F.xxhash64(key), F.lit(HASHES)).cast("int")


def day_number(time: Column) -> Column:
    return F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date"))


def bucket_of(key: Column, day: Column | None = None) -> Column:
    """The bucket of a key's rows, or of its rows of one day (see :func:`day_number`)."""
    return hash_part(key) if day is None else (day * HASHES + hash_part(key)).cast("int")


def content_of(spark: SparkSession, path: str) -> str:
    """What tells whether the files under ``path`` have changed: their names, sizes and times."""
    root, fs = _fs(spark, path)
    files = fs.listFiles(root, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


class StoredTables:
    """Tables under one root folder, changed by one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def state(self) -> dict:
        """The newest pointer: ``version``, ``tables`` and the writer's ``notes``."""
        names = [n for n in _names(self.spark, f"{self.root}/pointers") if n.endswith(".json")]
        if not names:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(_read_text(self.spark, f"{self.root}/pointers/{names[-1]}"))

    def folder(self, table: str, version: int) -> str:
        return f"{self.root}/tables/{table}/version={version}"

    def read(self, table: str, buckets: list[int] | None = None, state: dict | None = None) -> DataFrame | None:
        """The current rows, of all buckets or of some; None for a table not yet stored."""
        stored = (state or self.state())["tables"].get(table)
        if stored is None:
            return None
        schema = StructType.fromJson(stored["schema"])
        wanted = stored["buckets"] if buckets is None else {str(b) for b in buckets} & set(stored["buckets"])
        by_version: dict[int, list[str]] = {}
        for bucket in wanted:
            by_version.setdefault(stored["buckets"][bucket], []).append(bucket)
        frames = [
            self.spark.read.schema(schema).parquet(*(f"{self.folder(table, v)}/{BUCKET}={b}" for b in sorted(found, key=int)))
            for v, found in sorted(by_version.items())
        ]
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], schema)

    def pull(self, table: str, key: str, value: str) -> DataFrame | None:
        """The current rows of one key, read from its buckets only."""
        state = self.state()
        if table not in state["tables"]:
            return None
        part = self.spark.range(1).select(hash_part(F.lit(value))).first()[0]
        buckets = [int(b) for b in state["tables"][table]["buckets"] if int(b) % HASHES == part]
        return self.read(table, buckets, state).where(F.col(key) == F.lit(value))

    def write(self, table: str, version: int, rows: DataFrame, order: list[str]) -> dict:
        """Write rows that carry ``_bucket``; they take effect once :meth:`publish` names them.

        Files are sorted by ``order``, so that their statistics narrow a lookup.
        """
        path = self.folder(table, version)
        placed = rows.hint("rebalance", BUCKET).sortWithinPartitions(BUCKET, *order)
        placed.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        found = [n.partition("=")[2] for n in _names(self.spark, path) if n.startswith(f"{BUCKET}=")]
        return {"schema": json.loads(rows.drop(BUCKET).schema.json()), "buckets": dict.fromkeys(found, version)}

    def publish(self, version: int, written: dict[str, dict], replaced: dict[str, list[int] | None], notes: dict) -> None:
        """Make all written buckets current at once.

        ``replaced`` lists, for each table, the buckets that were rewritten,
        or None for all of them; those without rows now are gone.
        """
        tables = dict(self.state()["tables"])
        for name, new in written.items():
            gone = replaced[name]
            kept = {} if gone is None else {b: v for b, v in tables.get(name, {"buckets": {}})["buckets"].items() if int(b) not in set(gone)}
            tables[name] = {"schema": new["schema"], "buckets": kept | new["buckets"]}
        text = json.dumps({"version": version, "tables": tables, "notes": notes})
        _write_text(self.spark, f"{self.root}/pointers/{version:012d}.json", text)
