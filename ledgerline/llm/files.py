"""Files that tasks write to and read from the shared folder.

Paths are URIs of any store that Arrow knows, or absolute paths.  Names are
unique to a task's attempt, and readers only open files that a finished
task has reported, so a repeated task does no harm.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def write_new(folder: str, suffix: str, data: bytes) -> str:
    """Write ``data`` under a new name in ``folder``; returns the file's path."""
    store, path = fs.FileSystem.from_uri(folder)
    name = f"{uuid.uuid4().hex}{suffix}"
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(data)
    return f"{folder}/{name}"


def open_for_ranges(path: str):
    """A seekable file opened for range reads."""
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)


def one_by_one(listed: DataFrame) -> DataFrame:
    """The rows in as many partitions as there are, since each stands for a whole file.

    Without a stated number Spark merges them, as the rows themselves are short.
    """
    return listed.repartition(max(1, listed.count()))
