"""Run one job from the command line and write its result as Parquet.

    python -m ledgerline JOB TABLES_DIR OUT_DIR
    spark-submit --py-files ledgerline.zip ledgerline/__main__.py JOB TABLES_DIR OUT_DIR

``JOB`` is the name of any function ``(spark, tables_dir)`` in
``ledgerline.plans`` or ``ledgerline.streaming.jobs``; ``--list`` prints
them.  The session comes from ``SparkSession.builder.getOrCreate()``, so
cluster settings (including ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import accounts, archive, cleansing, deposits, enrichment, history, logins, quality, report, transactions
from ledgerline.streaming import jobs as streaming_jobs
from ledgerline.streaming import refresh

MODULES = (transactions, cleansing, deposits, report, accounts, history, enrichment, logins, quality, archive, streaming_jobs, refresh)


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    for name in ("account_latest_txn_inner", "account_latest_txn_right", "account_latest_txn_full"):
        found[name] = getattr(enrichment, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run a ledgerline job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.tables_dir and args.out_dir):
        parser.error("JOB, TABLES_DIR and OUT_DIR are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    jobs[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
