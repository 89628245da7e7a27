"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Python workers take this many bytes of rows at a time, so that wide rows do not fill their memory.
WORKER_BATCH = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Record times are instants; window labels and local days are computed
    with explicit offsets, which assumes the session formats in UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, checkpoints and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``.  Only a session on a
    single machine may leave that unset and gets a fresh local folder; on a
    cluster, executors could not read one, so this raises an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or getattr(sc, "_ledgerline_storage", None)
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = sc._ledgerline_storage = tempfile.mkdtemp(prefix="ledgerline-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the storage root for one run of a job."""
    return f"{storage_root(spark)}/{name}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs with Python stages (pandas state processors) pickle functions by
    module reference, so executors need the package.  It is zipped once per
    application and distributed with ``addPyFile``.  Workers get their rows in
    batches of bounded size.
    """
    import os
    import shutil

    import ledgerline

    spark.conf.set(*WORKER_BATCH)
    sc = spark.sparkContext
    if getattr(sc, "_ledgerline_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(ledgerline.__file__))
    staging = tempfile.mkdtemp(prefix="ledgerline-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "ledgerline"), "zip", os.path.dirname(package_dir), "ledgerline")
    sc.addPyFile(archive)
    sc._ledgerline_shipped = True
