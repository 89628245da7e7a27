"""Tables kept current from streams: equal to the batch jobs after restarts, with deletes for rows that leave."""

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.scans import offset_blocks
from ledgerline.plans import accounts, enrichment, logins, transactions
from ledgerline.session import storage_root
from ledgerline.sources.stored import StoredTables
from ledgerline.sources.topics import KEYED_SCHEMA, RAW_SCHEMA, read_records, table_path
from ledgerline.streaming import jobs
from ledgerline.streaming.kept import TABLES
from ledgerline.streaming.landing import land_in_arrival_order, land_topic
from ledgerline.streaming.tables import ACCOUNTS, LOGINS, RECORD_SCHEMAS, TXN, VERSION, read_messages, start_tables
from tests.conftest import data_dir
from tests.topics import account_value, at, key, login_value, txn_message

SMALL = "sf0.001"
BATCH_JOBS = {n: next(getattr(m, n) for m in (transactions, accounts, enrichment, logins) if hasattr(m, n)) for n in TABLES}


def _root(spark):
    return f"{storage_root(spark)}/kept-{uuid.uuid4().hex}"


def _rows(df, columns):
    tidy = lambda v: float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted((tuple(tidy(v) for v in r) for r in df.select(*columns).collect()), key=repr)


def _schema(df, columns):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*columns).schema)


def _run(spark, folders, root, tables, **options):
    jobs._run(start_tables(spark, folders, root, f"{root}/checkpoint", tables, **options))
    return StoredTables(spark, root)


@pytest.mark.parametrize("topics", [(TXN,), (LOGINS,), (TXN, ACCOUNTS)], ids=["transactions", "logins", "both"])
def test_tables_and_their_messages_equal_the_batch_jobs_after_a_restart(spark, topics):
    root, folders = _root(spark), {}
    for source in topics:
        records = read_records(spark, table_path(data_dir(SMALL), source), RECORD_SCHEMAS[source])
        blocked = offset_blocks(records, "rec_partition", "rec_offset", 1, blocks_per_partition=3)
        folders[source] = f"{root}/in/{source}"
        # The newest third comes first, so that all other records are late; a few come again later.
        for i, block in enumerate([F.col("_blk") >= 2, (F.col("_blk") < 2) | (F.col("rec_offset") % 5 == 0)]):
            land_in_arrival_order(blocked.where(block).drop("_blk"), f"{root}/later{i}/{source}", 1)
    uses = {"login": (LOGINS,), "accou": (TXN, ACCOUNTS)}
    tables = {n: t for n, t in TABLES.items() if uses.get(n[:5], (TXN,)) == topics}
    for i in range(2):
        for source in topics:
            spark.read.schema(RECORD_SCHEMAS[source]).option("recursiveFileLookup", "true").parquet(f"{root}/later{i}/{source}").write.parquet(
                f"{folders[source]}/chunk={i}"
            )
        store = _run(spark, folders, root, tables)
    for name, table in tables.items():
        expected = BATCH_JOBS[name](spark, data_dir(SMALL))
        kept = table.rows(store, name)
        columns = [c for c in expected.columns if c in kept.columns]
        want = _rows(expected, columns)
        # No account is that busy in the small topics; another test has alerts.
        assert (want or name == "txn_velocity_alerts") and _rows(kept, columns) == want, name
        assert _rows(read_messages(spark, root, name, _schema(expected, columns)), columns) == want, name


def _txn(i, acc, seconds, amount="10.00"):
    return (0, i, at(seconds), txn_message(f"TXN{i}", "PAYMENT", "P01", amount, acc, "2024-02-09 10:00:00", "ATM", "2024-02-09 10:00:01"))


def _account(i, acc, seconds, balance=1.0, kind="Savings"):
    return (1, i, at(seconds), key(acc), None if balance is None else account_value("Ann", balance, kind, "2024-02-09T10:00:00.000"))


def _land(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/chunk={i}")
    return folder


def test_rows_that_leave_a_table_become_deletes(spark):
    root = _root(spark)
    names = ["account_snapshot", "account_balance_total_per_type", "account_latest_txn_inner", "account_txn_stream_full"]
    tables = {n: TABLES[n] for n in names}
    steps = [
        ([_txn(1, "ACC1", 0)], [_account(1, "ACC1", 100, 5.0), _account(2, "ACC2", 100, 7.0, "Loan")]),
        # ACC1 is deleted, ACC2 changes its type, and a late change of ACC1 falls beside its transaction.
        ([_txn(2, "ACC2", 500)], [_account(3, "ACC1", 20, 6.0), _account(4, "ACC1", 101, None), _account(5, "ACC2", 102, 8.0, "Savings")]),
    ]
    for i, (txn, changes) in enumerate(steps):
        folders = {TXN: _land(spark, f"{root}/txn", i, txn, RAW_SCHEMA), ACCOUNTS: _land(spark, f"{root}/acc", i, changes, KEYED_SCHEMA)}
        store = _run(spark, folders, root, tables)
    current = {n: t.rows(store, n) for n, t in tables.items()}
    assert _rows(current["account_snapshot"], ["account_id", "account_balance"]) == [("ACC2", 8.0)]
    assert _rows(current["account_balance_total_per_type"], ["account_type", "account_count", "balance_total"]) == [("Savings", 1, 8.0)]
    assert _rows(current["account_latest_txn_inner"], ["acc_no", "latest_txn_id"]) == [("ACC2", "TXN2")]
    written = spark.read.parquet(f"{root}/messages/account_latest_txn_inner").where(F.col(VERSION) == 2)
    assert {(r.msg_key, r.msg_value is None) for r in written.collect()} == {('"ACC1"', True), ('"ACC2"', False)}
    # The transaction of ACC1 was alone at first; that row goes when its partner arrives.
    pairs = read_messages(spark, root, "account_txn_stream_full", "txn_offset long, acc_offset long")
    assert _rows(pairs, ["txn_offset", "acc_offset"]) == sorted([(1, 3), (2, None), (None, 1), (None, 2), (None, 5)], key=repr)


def test_busy_accounts_raise_alerts_once_their_window_has_enough_transactions(spark):
    from tests.topics import write_tables

    root, tables = _root(spark), {"txn_velocity_alerts": TABLES["txn_velocity_alerts"]}
    rows = [_txn(i, "ACC1", i) for i in range(3)] + [_txn(10 + i, "ACC0000000007", i) for i in range(3)]
    alerts = []
    for i, part in enumerate([rows[:2], rows[2:]]):
        store = _run(spark, {TXN: _land(spark, f"{root}/in", i, part, RAW_SCHEMA)}, root, tables)
        alerts.append(tables["txn_velocity_alerts"].rows(store, "txn_velocity_alerts"))
    folder = write_tables(spark, f"{root}/tables", txn=rows)
    columns = ["acc_no", "window_start", "window_end", "txn_count"]
    expected = _rows(transactions.txn_velocity_alerts(spark, folder), columns)
    assert _rows(alerts[0], columns) == [] and _rows(alerts[1], columns) == expected
    assert [(r[0], r[3]) for r in expected] == [("ACC1", 3)] * 3


def test_a_login_between_two_sessions_merges_them_also_across_midnight(spark):
    root, day = _root(spark), 14 * 3600
    tables = {"logins_session": TABLES["logins_session"]}
    login = lambda i, seconds: (0, i, at(seconds), key("U"), login_value())
    for i, rows in enumerate([[login(1, day - 25), login(2, day + 25), login(3, 5)], [login(4, day)]]):
        store = _run(spark, {LOGINS: _land(spark, f"{root}/in", i, rows, KEYED_SCHEMA)}, root, tables)
    sessions = tables["logins_session"].rows(store, "logins_session")
    expected = sorted([("U", at(5), at(5), 1), ("U", at(day - 25), at(day + 25), 3)], key=repr)
    columns = ["user_id", "window_start", "window_end", "login_count"]
    found = sessions.select("user_id", F.unix_seconds("window_start"), F.unix_seconds("window_end"), "login_count").collect()
    assert sorted(tuple(r) for r in found) == sorted((u, int(a.timestamp()), int(b.timestamp()), n) for u, a, b, n in expected)
    # Both old sessions are gone from the messages too: one start is new, the other was replaced.
    described = read_messages(spark, root, "logins_session", "user_id string, window_start timestamp, window_end timestamp, login_count long")
    assert _rows(described, columns) == _rows(sessions, columns)


def test_live_enrichment_does_not_depend_on_where_batches_are_cut(spark):
    tables = data_dir(SMALL)
    columns = ["_partition", "_offset", "join_key", "account_name", "account_balance"]
    root = _root(spark)
    txn = land_topic(spark, tables, TXN, RAW_SCHEMA, f"{root}/in", 4)
    acc = land_topic(spark, tables, ACCOUNTS, KEYED_SCHEMA, f"{root}/in", 4)
    jobs._run(jobs.start_enrichment(spark, acc, txn, f"{root}/whole", f"{root}/ck1"))
    whole = _rows(jobs.read_enriched(spark, f"{root}/whole"), columns)
    # The same intervals arrive one by one, with a stop after each.
    for i in range(4):
        for source, folder, schema in ((TXN, txn, RAW_SCHEMA), (ACCOUNTS, acc, KEYED_SCHEMA)):
            spark.read.schema(schema).parquet(f"{folder}/chunk={i:05d}").write.parquet(f"{root}/slow/{source}/chunk={i:05d}")
        jobs._run(jobs.start_enrichment(spark, f"{root}/slow/{ACCOUNTS}", f"{root}/slow/{TXN}", f"{root}/cut", f"{root}/ck2"))
    assert len(whole) == transactions.txn_accepted(spark, tables).count()
    assert _rows(jobs.read_enriched(spark, f"{root}/cut"), columns) == whole


def test_a_second_pull_reads_no_topic(spark, tmp_tables):
    from tests.topics import write_tables

    folder = write_tables(spark, tmp_tables, accounts=[_account(1, "ACC1", 0, 5.0), _account(2, "ACC2", 0, 7.0)])
    first = accounts.account_pull_by_key(spark, folder, "ACC1")
    second = accounts.account_pull_by_key(spark, folder, "ACC2")
    assert [r.account_balance for r in first.collect()] == [5.0] and [r.account_balance for r in second.collect()] == [7.0]
    read = {f.rsplit("/tables/account_snapshot/")[1].split("/")[1] for f in second.inputFiles()}
    assert len(read) == 1 and all("served" in f for f in second.inputFiles())
    # A changed topic gives a new table.
    write_tables(spark, tmp_tables, accounts=[_account(3, "ACC1", 0, 6.0)])
    assert [r.account_balance for r in accounts.account_pull_by_key(spark, folder, "ACC1").collect()] == [6.0]


def test_a_merge_leaves_other_buckets_their_files(spark):
    from ledgerline.sources.accounts import decode_accounts

    store = StoredTables(spark, _root(spark))
    changes = lambda rows: decode_accounts(spark.createDataFrame(rows, KEYED_SCHEMA))
    accounts.merge_stored_accounts(store, changes([_account(i, f"ACC{i}", 0) for i in range(50)]))
    before = store.state()["tables"]["accounts"]["buckets"]
    accounts.merge_stored_accounts(store, changes([_account(60, "ACC7", 0, 9.0)]))
    after = store.state()["tables"]["accounts"]["buckets"]
    assert len(before) > 4 and sum(before[b] != after[b] for b in before) == 1
    assert accounts.live_rows(store.read("accounts")).where("account_balance = 9").count() == 1


def test_messages_are_written_without_sorting_them(spark, tmp_path):
    from ledgerline.streaming.tables import write_messages

    spilled = spark.range(400_000).select(F.concat(F.lit("K"), "id").alias("k"), F.struct(F.repeat(F.lit("x"), 100).alias("text")).alias("after")).coalesce(1)
    write_messages(spilled, ["k"], str(tmp_path / "out"))
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    last = executions.apply(executions.size() - 1).physicalPlanDescription()
    assert "WriteFiles" in last and "Sort" not in last
    assert spark.read.parquet(str(tmp_path / "out")).groupBy("out_partition").count().count() == 3
