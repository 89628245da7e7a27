"""Streaming jobs: batch equals stream, restarts, late data and live sessions."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from ledgerline.operators.scans import offset_blocks
from ledgerline.plans import accounts, enrichment, logins, transactions
from ledgerline.session import storage_root
from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA, read_records, table_path
from ledgerline.streaming import jobs
from ledgerline.streaming.changelog import fold_changelog, read_changelog
from ledgerline.streaming.landing import land_in_arrival_order, land_topic
from tests.conftest import data_dir
from tests.topics import account_value, at, key, login_value, txn_message, write_tables

SMALL = "sf0.001"


def _fresh(spark, name):
    return f"{storage_root(spark)}/{name}-{uuid.uuid4().hex}"


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_staging_resumes_without_loss_or_repeats(spark):
    root = _fresh(spark, "staging")
    records = read_records(spark, table_path(data_dir(SMALL), "txn_raw"), RAW_SCHEMA)
    blocked = offset_blocks(records, "rec_partition", "rec_offset", 1, blocks_per_partition=4)
    land_in_arrival_order(blocked.where(F.col("_blk") < 2).drop("_blk"), f"{root}/in/first", 2)
    jobs._run(jobs.start_transaction_staging(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt"))
    first = spark.read.parquet(f"{root}/out/stage").count()
    # More records land after the stop; the restarted query takes only those.
    land_in_arrival_order(blocked.where(F.col("_blk") >= 2).drop("_blk"), f"{root}/in/second", 2)
    jobs._run(jobs.start_transaction_staging(spark, f"{root}/in", f"{root}/out", f"{root}/ckpt"))
    staged = spark.read.parquet(f"{root}/out/stage")
    expected = transactions.txn_accepted(spark, data_dir(SMALL))
    assert 0 < first < staged.count()
    assert _rows(staged, ["_partition", "_offset"]) == _rows(expected, ["_partition", "_offset"])
    assert spark.read.parquet(f"{root}/out/errors").count() > 0


def test_changelog_folds_to_the_batch_table(spark):
    changelog = jobs.latest_txn_changelog(spark, data_dir(SMALL), chunks=4)
    assert changelog.select("_batch_id").distinct().count() > 1
    folded = fold_changelog(changelog, ["acc_no"])
    expected = transactions.latest_txn_per_account(spark, data_dir(SMALL))
    assert _rows(folded, expected.columns) == _rows(expected, expected.columns)


def test_arrival_order_enrichment_in_one_batch_equals_batch_enrichment(spark):
    live = jobs.txn_enriched_arrival_order(spark, data_dir(SMALL), chunks=1)
    batch = enrichment.txn_enriched(spark, data_dir(SMALL))
    cols = ["_partition", "_offset", "join_key", "account_balance"]
    assert _rows(live, cols) == _rows(batch, cols)


def test_arrival_order_enrichment_keeps_every_transaction(spark):
    live = jobs.txn_enriched_arrival_order(spark, data_dir(SMALL), chunks=4)
    batch = transactions.txn_accepted(spark, data_dir(SMALL))
    assert _rows(live, ["_partition", "_offset"]) == _rows(batch, ["_partition", "_offset"])


def test_records_three_days_late_still_count(spark, tmp_tables):
    hours = 3600
    message = lambda i, acc: txn_message(f"TXN{i}", "PAYMENT", "P01", "10.00", acc, "2024-02-09 10:00:00", "ATM", "2024-02-09 10:00:01")
    txn = [(0, i, at(100 * hours + i), message(i, "ACC001")) for i in range(3)] + [(0, 3, at(28 * hours), message(3, "ACC002"))]
    value = account_value("Ann", 1.0, "Savings", "2024-02-09T10:00:00.000")
    changes = [(0, i, at(s), key(acc), value) for i, (s, acc) in enumerate([(100 * hours, "ACC001"), (27 * hours, "ACC002"), (101 * hours, "ACC003")])]
    folder = write_tables(spark, tmp_tables, txn=txn, accounts=changes)
    latest = fold_changelog(jobs.latest_txn_changelog(spark, folder, chunks=4), ["acc_no"])
    assert _rows(latest, ["acc_no", "latest_txn_id"]) == [("ACC001", "TXN2"), ("ACC002", "TXN3")]
    live = {r.txn_id: r.account_name for r in jobs.txn_enriched_arrival_order(spark, folder, chunks=4).collect()}
    assert set(live) == {"TXN0", "TXN1", "TXN2", "TXN3"} and live["TXN3"] == "Ann"


def test_live_session_changes_fold_to_the_batch_sessions(spark):
    changes = jobs.logins_session_live_changes(spark, data_dir(SMALL), chunks=4).collect()
    alive = {}
    for r in sorted(changes, key=lambda r: (r["_batch_id"], r.retract is False)):
        k = (r.user_id, r.window_start, r.window_end, r.login_count)
        alive[k] = alive.get(k, 0) + (-1 if r.retract else 1)
    final = sorted(k for k, n in alive.items() if n > 0)
    expected = _rows(logins.logins_session(spark, data_dir(SMALL)), ["user_id", "window_start", "window_end", "login_count"])
    assert final == expected


def test_late_logins_beyond_grace_are_dropped(spark):
    root = _fresh(spark, "grace")
    base = dt.datetime(2024, 3, 4, 10, 0, 0, tzinfo=dt.timezone.utc)
    files = [
        [(0, 1, base, key("U"), login_value()), (0, 2, base + dt.timedelta(hours=3), key("V"), login_value())],
        [(0, 3, base + dt.timedelta(hours=3, seconds=1), key("V"), login_value())],
        # Two hours behind the newest record time: later than the 1 hour grace.
        [(0, 4, base + dt.timedelta(seconds=5), key("U"), login_value())],
        [(0, 5, base + dt.timedelta(hours=6), key("V"), login_value())],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, KEYED_SCHEMA).coalesce(1).write.parquet(f"{root}/in/f{i}")
    from ledgerline.sources.logins import decode_logins

    stream = decode_logins(jobs.follow(spark, f"{root}/in", KEYED_SCHEMA, late_bound="1 hour", files_per_batch=1))
    query = (
        jobs.late_grace_counts(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    jobs._run(query)
    counts = {(r.user_id, r.login_count) for r in spark.read.parquet(f"{root}/out").collect()}
    assert ("U", 1) in counts and ("U", 2) not in counts


def test_stream_pairing_equals_batch_pairing(spark):
    root = _fresh(spark, "pairing")
    acc = land_topic(spark, data_dir(SMALL), "account_cdc", KEYED_SCHEMA, f"{root}/in", 3)
    txn = land_topic(spark, data_dir(SMALL), "txn_raw", RAW_SCHEMA, f"{root}/in", 3)
    jobs._run(jobs.start_pairing(spark, acc, txn, f"{root}/out", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/out")
    expected = enrichment.account_txn_correlated(spark, data_dir(SMALL))
    cols = ["acc_partition", "acc_offset", "txn_partition", "txn_offset"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_streamed_tables_fold_to_the_batch_tables(spark):
    root = _fresh(spark, "tables")
    acc = land_topic(spark, data_dir(SMALL), "account_cdc", KEYED_SCHEMA, f"{root}/in", 3)
    txn = land_topic(spark, data_dir(SMALL), "txn_raw", RAW_SCHEMA, f"{root}/in", 3)
    jobs._run(jobs.start_account_table(spark, acc, f"{root}/accounts", f"{root}/ck1"))
    table = fold_changelog(read_changelog(spark, f"{root}/accounts"), ["account_id"]).where(~F.col("deleted")).drop("deleted")
    expected = accounts.account_snapshot(spark, data_dir(SMALL))
    assert _rows(table, expected.columns) == _rows(expected, expected.columns)

    jobs._run(jobs.start_latest_beside_account(spark, acc, txn, f"{root}/joined", f"{root}/ck2"))
    folded = fold_changelog(read_changelog(spark, f"{root}/joined"), ["_key"])
    for how, job in [
        ("inner", enrichment.account_latest_txn_inner),
        ("right", enrichment.account_latest_txn_right),
        ("full", enrichment.account_latest_txn_full),
    ]:
        want = job(spark, data_dir(SMALL))
        assert _rows(jobs.joined_view(folded, how), want.columns) == _rows(want, want.columns), how


def test_latest_table_is_written_in_three_partition_folders(spark):
    import os

    root = _fresh(spark, "partitioned")
    table = transactions.latest_txn_partitioned(spark, data_dir(SMALL))
    transactions.write_partitioned(table, root)
    folders = sorted(f for f in os.listdir(root) if f.startswith("out_partition="))
    assert folders == ["out_partition=0", "out_partition=1", "out_partition=2"]
    back = spark.read.parquet(root)
    assert _rows(back, table.columns) == _rows(table, table.columns)
    # The partition depends on the account number alone: recomputing it on
    # another table version gives the same folder for every key.
    again = transactions.latest_txn_partitioned(spark, data_dir("sf0.01")).select("acc_no", "out_partition")
    merged = again.join(table.select("acc_no", F.col("out_partition").alias("first")), "acc_no")
    assert merged.where(F.col("out_partition") != F.col("first")).count() == 0


def test_pairing_from_latest_skips_existing_records_and_keeps_its_start(spark):
    from ledgerline.plans.enrichment import pair
    from ledgerline.sources.accounts import decode_accounts
    from ledgerline.sources.transactions import decode_txn_records, parse_transactions
    from ledgerline.plans.transactions import stage

    root = _fresh(spark, "latest")
    parts = {}
    for name, schema in (("account_cdc", KEYED_SCHEMA), ("txn_raw", RAW_SCHEMA)):
        records = read_records(spark, table_path(data_dir("sf0.01"), name), schema)
        parts[name] = offset_blocks(records, "rec_partition", "rec_offset", 1, blocks_per_partition=3)
        land_in_arrival_order(parts[name].where(F.col("_blk") == 0).drop("_blk"), f"{root}/{name}/a", 1)
    acc, txn = f"{root}/account_cdc", f"{root}/txn_raw"
    jobs._run(jobs.start_pairing_from_latest(spark, acc, txn, f"{root}/out", f"{root}/ckpt"))
    assert spark.read.parquet(f"{root}/out").count() == 0
    for name in parts:
        land_in_arrival_order(parts[name].where(F.col("_blk") >= 1).drop("_blk"), f"{root}/{name}/b", 2)
    jobs._run(jobs.start_pairing_from_latest(spark, acc, txn, f"{root}/out", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/out")
    later = {n: p.where(F.col("_blk") >= 1).drop("_blk").distinct() for n, p in parts.items()}
    expected = pair(decode_accounts(later["account_cdc"]), stage(parse_transactions(decode_txn_records(later["txn_raw"]))))
    cols = ["acc_partition", "acc_offset", "txn_partition", "txn_offset"]
    assert got.count() > 0
    assert _rows(got, cols) == _rows(expected, cols)


def test_session_increments_store_the_table_after_each_day(spark):
    from ledgerline.plans.increments import day_increments
    from ledgerline.sources.logins import keyed_logins

    state = _fresh(spark, "session-days")
    final = logins.logins_session_incremental(spark, data_dir(SMALL), state_dir=state)
    cols = ["user_id", "window_start", "window_end", "login_count"]
    cal = day_increments(logins.FIRST_DAY, logins.DAYS)
    day = 3
    stored = spark.read.parquet(*[f"{state}/day={i}/closed" for i in range(day + 1)], f"{state}/day={day}/open")
    applied = keyed_logins(spark, data_dir(SMALL)).where(F.to_date("_rowtime") <= F.lit(cal[day]))
    expected = logins.login_sessions(applied)
    assert _rows(stored, cols) == _rows(expected, cols)
    # A rerun with the same state resumes after the last stored day.
    again = logins.logins_session_incremental(spark, data_dir(SMALL), state_dir=state)
    assert _rows(again, cols) == _rows(final, cols)


def test_streamed_login_windows_fold_to_the_batch_tables(spark):
    root = _fresh(spark, "login-windows")
    folder = land_topic(spark, data_dir(SMALL), "login_events", KEYED_SCHEMA, f"{root}/in", 3)
    for slide, job in ((None, logins.logins_tumbling), ("10 seconds", logins.logins_hopping)):
        name = "hop" if slide else "tumble"
        jobs._run(jobs.start_login_windows(spark, folder, f"{root}/{name}", f"{root}/ck-{name}", slide))
        folded = fold_changelog(read_changelog(spark, f"{root}/{name}"), ["user_id", "window_start"])
        cols = ["user_id", "window_start", "window_end", "login_count", "start_time", "end_time"]
        assert _rows(folded, cols) == _rows(job(spark, data_dir(SMALL)), cols)


def test_streamed_change_feed_equals_the_batch_feed(spark):
    root = _fresh(spark, "feed")
    folder = land_topic(spark, data_dir("odd"), "account_cdc", KEYED_SCHEMA, f"{root}/in", 3)
    jobs._run(jobs.start_account_feed(spark, folder, f"{root}/out", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/out")
    expected = accounts.account_changes_feed(spark, data_dir("odd"))
    cols = ["_partition", "_offset", "account_id", "deleted", "account_balance"]
    assert _rows(got, cols) == _rows(expected, cols)


def test_streamed_monitor_equals_the_batch_monitor(spark):
    root = _fresh(spark, "monitor")
    folder = land_topic(spark, data_dir("odd"), "txn_raw", RAW_SCHEMA, f"{root}/in", 3)
    jobs._run(jobs.start_accepted_monitor(spark, folder, f"{root}/out", f"{root}/ckpt"))
    got = spark.read.parquet(f"{root}/out")
    expected = transactions.accepted_txn_monitor(spark, data_dir("odd"))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_a_chunk_of_many_files_is_one_micro_batch(spark, tmp_tables):
    # Neighbouring logins lie in different files, so every chunk has logins from each of them.
    rows = [(0, i, at(100 * i), key(f"U{i % 3}"), login_value()) for i in sorted(range(40), key=lambda i: i % 4)]
    folder = write_tables(spark, tmp_tables, logins=rows)
    changes = jobs.logins_session_live_changes(spark, folder, chunks=2)
    assert changes.select("_batch_id").distinct().count() == 2
    assert changes.where("NOT retract").count() == 40


def test_the_changelog_has_one_batch_for_each_chunk_of_many_files(spark, tmp_tables):
    message = lambda i: txn_message(f"TXN{i}", "PAYMENT", "P01", "10.00", f"ACC{i % 3}", "2024-02-09 10:00:00", "ATM", "2024-02-09 10:00:01")
    rows = [(0, i, at(i), message(i)) for i in sorted(range(40), key=lambda i: i % 4)]
    changelog = jobs.latest_txn_changelog(spark, write_tables(spark, tmp_tables, txn=rows + rows[:9]), chunks=2)
    assert _rows(changelog, ["acc_no"]) == [("ACC0",)] * 2 + [("ACC1",)] * 2 + [("ACC2",)] * 2
    assert _rows(fold_changelog(changelog, ["acc_no"]), ["acc_no", "latest_txn_id"]) == [("ACC0", "TXN39"), ("ACC1", "TXN37"), ("ACC2", "TXN38")]


def test_live_enrichment_takes_one_chunk_at_a_time(spark, tmp_tables, monkeypatch):
    from ledgerline.sources.stored import StoredTables

    roots, start = set(), jobs.start_enrichment
    monkeypatch.setattr(jobs, "start_enrichment", lambda spark, acc, txn, root, *rest: roots.add(root) or start(spark, acc, txn, root, *rest))
    message = lambda i: txn_message(f"TXN{i}", "PAYMENT", "P01", "10.00", "ACC1", "2024-02-09 10:00:00", "ATM", "2024-02-09 10:00:01")
    changes = [(0, i, at(i), key("ACC1"), account_value("Ann", float(i), "Savings", "2024-02-09T10:00:00.000")) for i in range(4)]
    folder = write_tables(spark, tmp_tables, txn=[(0, i, at(i), message(i)) for i in range(4)], accounts=changes)
    assert _rows(jobs.txn_enriched_arrival_order(spark, folder, chunks=2), ["txn_id", "account_balance"]) == [(f"TXN{i}", float(i)) for i in range(4)]
    assert StoredTables(spark, roots.pop()).state()["notes"]["batch"] == 1


def test_logins_are_late_by_their_offsets_and_not_by_their_files(spark, tmp_tables):
    # Old logins have the first offsets, in files beside those of much newer ones.
    rows = [(0, i, at(i if i < 4 else 36_000 + i), key(f"U{i}"), login_value()) for i in (4, 5, 0, 1, 6, 7, 2, 3)]
    counts = jobs.logins_tumbling_late_grace(spark, write_tables(spark, tmp_tables, logins=rows), chunks=1)
    assert _rows(counts, ["user_id", "login_count"]) == [(f"U{i}", 1) for i in range(4)]
