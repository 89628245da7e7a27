"""Edge cases the scripted scenarios do not reach."""

import datetime as dt

from ledgerline.operators.changelog import merge_state
from ledgerline.plans import accounts, enrichment, logins, transactions
from ledgerline.plans.accounts import LOG_ORDER, PAYLOAD
from tests.topics import account_value, at, key, login_value, txn_message, write_tables


def _txn(offset, seconds, txn_id, acc="ACC001", channel="ATM", amount="10.00"):
    return (0, offset, at(seconds), txn_message(txn_id, "PAYMENT", "P01", amount, acc, "2024-02-09 10:00:00", channel, "2024-02-09 10:00:01"))


def _acc(offset, seconds, acc="ACC001", balance=1.0, name="Ann"):
    return (0, offset, at(seconds), key(acc), account_value(name, balance, "Savings", "2024-02-09T10:00:00.000"))


def test_pairs_within_the_band_multiply(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        accounts=[_acc(0, 0), _acc(1, 5), _acc(2, 100)],
        txn=[_txn(0, 10, "T1"), _txn(1, 20, "T2"), _txn(2, 130, "T3"), _txn(3, 130.001, "T4")],
    )
    pairs = sorted((r.acc_offset, r.txn_id) for r in enrichment.account_txn_correlated(spark, d).collect())
    assert pairs == [(0, "T1"), (0, "T2"), (1, "T1"), (1, "T2"), (2, "T3")]
    full = enrichment.account_txn_stream_full(spark, d).collect()
    assert sorted((r.acc_offset, r.txn_id) for r in full if r.acc_offset is None or r.txn_id is None) == [(None, "T4")]


def test_enrichment_edges(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        accounts=[
            _acc(0, 10, "SAME", 5.0),
            _acc(1, 50, "LATE", 7.0),
            _acc(2, 0, "GONE", 1.0),
            (0, 3, at(20), key("GONE"), None),
        ],
        txn=[
            _txn(0, 10, "T_same", acc="SAME"),
            _txn(1, 30, "T_late", acc="LATE"),
            _txn(2, 40, "T_gone", acc="GONE"),
            _txn(3, 41, "T_unknown", acc="NOPE"),
            (0, 4, at(42), "T_noacc|PAYMENT|P01|1.00"),
        ],
    )
    enriched = {r.txn_id: r for r in enrichment.txn_enriched(spark, d).collect()}
    assert enriched["T_same"].account_balance == 5.0
    assert enriched["T_late"].join_key is None
    assert enriched["T_gone"].join_key is None and enriched["T_gone"].account_name is None
    inner = {r.txn_id for r in enrichment.txn_enriched_inner(spark, d).collect()}
    assert inner == {"T_same"}
    reasons = {r.txn_id: r.reason for r in enrichment.txn_account_misses(spark, d).collect()}
    assert reasons == {"T_late": "not_yet", "T_gone": "deleted", "T_unknown": "unknown", "T_noacc": "no_account"}
    latest = {r.acc_no: r.account_name for r in enrichment.account_latest_txn(spark, d).collect()}
    # The account created after its transaction is filled in; the deleted one is not.
    assert latest == {"SAME": "Ann", "LATE": "Ann", "GONE": None, "NOPE": None}


def test_latest_value_skips_a_null_amount(spark, tmp_tables):
    d = write_tables(spark, tmp_tables, txn=[_txn(0, 0, "T1", amount="5.00"), _txn(1, 1, "T2", amount="n/a")])
    row = transactions.latest_txn_per_account(spark, d).first()
    assert (row.latest_txn_id, row.latest_txn_amt) == ("T2", 5.0)


def test_login_on_a_window_end_opens_the_next_window(spark, tmp_tables):
    base = dt.datetime(2024, 3, 4, 0, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(0, i, base + dt.timedelta(seconds=s), key("U"), login_value()) for i, s in enumerate([0, 29.999, 30])]
    d = write_tables(spark, tmp_tables, logins=rows)
    counts = sorted((r.window_start.second, r.login_count) for r in logins.logins_tumbling(spark, d).collect())
    assert counts == [(0, 2), (30, 1)]


def test_sessions_extend_across_midnight_increments(spark, tmp_tables):
    base = dt.datetime(2024, 3, 4, 23, 59, 50, tzinfo=dt.timezone.utc)
    rows = [(0, i, base + dt.timedelta(seconds=s), key("U"), login_value()) for i, s in enumerate([0, 25, 50, 200])]
    d = write_tables(spark, tmp_tables, logins=rows)
    rows = sorted((r.window_start, r.window_end, r.login_count) for r in logins.logins_session_incremental(spark, d).collect())
    assert rows == sorted((r.window_start, r.window_end, r.login_count) for r in logins.logins_session(spark, d).collect())
    assert [r[2] for r in rows] == [3, 1]


def test_feed_skips_deletes_of_keys_that_are_not_live(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        accounts=[(0, 0, at(0), key("A"), None), _acc(1, 1, "A"), (0, 2, at(2), key("A"), None), (0, 3, at(3), key("A"), None)],
    )
    feed = [(r._offset, r.deleted) for r in accounts.account_changes_feed(spark, d).orderBy("_offset").collect()]
    assert feed == [(1, False), (2, True)]


def test_merging_the_same_records_again_changes_nothing(spark, tmp_tables):
    d = write_tables(spark, tmp_tables, accounts=[_acc(0, 0, "A", 1.0), (0, 1, at(1), key("A"), None), _acc(2, 2, "B", 2.0)])
    changes = accounts.account_changes_decode(spark, d)
    once = merge_state(changes.limit(0).select("account_id", *PAYLOAD, "deleted", *LOG_ORDER), changes, "account_id", LOG_ORDER, PAYLOAD)
    twice = merge_state(once, changes, "account_id", LOG_ORDER, PAYLOAD)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert accounts.account_snapshot_upsert(spark, d).count() == 1


def test_appended_records_continue_offsets_per_partition(spark, tmp_path):
    from ledgerline.sources.topics import KEYED_SCHEMA, append_records

    folder = str(tmp_path / "topic")
    first = spark.createDataFrame([(at(0), key("A"), "{}"), (at(1), key("B"), "{}")], "rec_ts timestamp, msg_key string, msg_value string")
    append_records(spark, first, folder, KEYED_SCHEMA, 3, key="msg_key")
    # The same message again is a new record (a producer retry), not a copy.
    again = spark.createDataFrame([(at(2), key("A"), "{}"), (at(2), key("A"), "{}")], "rec_ts timestamp, msg_key string, msg_value string")
    append_records(spark, again, folder, KEYED_SCHEMA, 3, key="msg_key")
    stored = spark.read.parquet(folder).collect()
    a = sorted((r.rec_partition, r.rec_offset) for r in stored if r.msg_key == key("A"))
    assert len(a) == 3 and len({p for p, _ in a}) == 1
    assert [o for _, o in a] == sorted(o for _, o in a) and len({o for _, o in a}) == 3


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from ledgerline.__main__ import available_jobs, main

    assert {"txn_accepted", "account_latest_txn_full", "latest_txn_changelog"} <= set(available_jobs())
    assert main(["--list"]) == 0
    assert "logins_session" in capsys.readouterr().out
    from tests.conftest import data_dir

    out = str(tmp_path / "out")
    assert main(["account_snapshot", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == accounts.account_snapshot(spark, data_dir("sf0.001")).count()
