"""Scripted banking scenarios (routing, pairing, enrichment, latest values, login windows), with explicit record times."""

import datetime as dt

from ledgerline.plans import accounts, enrichment, logins, transactions
from tests.topics import account_value, at, key, login_value, txn_message, write_tables


def _txn(offset, seconds, *fields):
    return (0, offset, at(seconds), txn_message(*fields))


def test_routing_accepts_and_rejects(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        txn=[
            _txn(0, 0, "TXN1001", "DEPOSIT", "D01", "5000.00", "ACC001", "2024-02-09 10:00:00", "ATM", "2024-02-09 10:00:05"),
            _txn(1, 1, "000000", "TEST", "X00", "0.00", "ACC999", "2024-02-09 10:10:00", "Mobile", "2024-02-09 10:10:05"),
        ],
    )
    accepted = transactions.txn_accepted(spark, d).collect()
    rejected = transactions.txn_rejected(spark, d).collect()
    assert [r.txn_id for r in accepted] == ["TXN1001"]
    assert accepted[0].txn_amt == 5000.0
    assert accepted[0].raw_fields[6] == "ATM"
    assert [(r.txn_id, r.acc_no, r.acc_no_mask) for r in rejected] == [("000000", "ACC999", "ACC9nn")]


def _account(offset, seconds, acc, name, balance, acc_type, ts, op="c"):
    return (0, offset, at(seconds), key(acc), account_value(name, balance, acc_type, ts, op))


def test_stream_stream_pairs_on_record_time(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        accounts=[
            _account(0, 0, "ACC001", "John Doe", 10000.00, "Savings", "2024-02-09T10:00:00.000"),
            _account(1, 1, "ACC002", "Jane Smith", 50000.00, "Current", "2024-02-09T10:00:00.000"),
        ],
        txn=[
            _txn(0, 10, "TXN2001", "WITHDRAW", "W01", "1000.00", "ACC001", "2024-02-09 10:00:10", "ATM", "2024-02-09 10:00:15"),
            _txn(1, 45, "TXN2002", "DEPOSIT", "D01", "500.00", "ACC002", "2024-02-09 10:00:10", "ATM", "2024-02-09 10:00:15"),
        ],
    )
    rows = enrichment.account_txn_correlated(spark, d).collect()
    assert [(r.account_id, r.txn_id, r.trans_ts) for r in rows] == [("ACC001", "TXN2001", "2024-02-09 10:00:15")]
    assert rows[0].account_ts == dt.datetime(2024, 2, 9, 10, 0)


def test_stream_table_join_sees_the_row_current_at_the_event(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        accounts=[
            _account(0, 0, "ACC001", "John Doe", 12000.00, "Savings", "2024-02-09T12:00:00.000"),
            _account(1, 1, "ACC002", "Jane Smith", 80000.00, "Current", "2024-02-09T12:00:00.000"),
            _account(2, 4, "ACC001", "John Doe", 11500.00, "Savings", "2024-02-09T12:10:00.000", "u"),
        ],
        txn=[
            _txn(0, 2, "TXN3001", "PAYMENT", "P01", "500.00", "ACC001", "2024-02-09 12:05:00", "App", "2024-02-09 12:05:05"),
            _txn(1, 3, "TXN3002", "PAYMENT", "P01", "500.00", "ACC003", "2024-02-09 12:05:00", "App", "2024-02-09 12:05:05"),
            _txn(2, 5, "TXN3003", "PAYMENT", "P01", "200.00", "ACC001", "2024-02-09 12:15:00", "App", "2024-02-09 12:15:05"),
        ],
    )
    rows = sorted((tuple(r)[:7] for r in enrichment.txn_enriched(spark, d).collect()), key=lambda r: r[1])
    assert rows == [
        ("ACC001", "TXN3001", "P01", 500.0, "John Doe", "Savings", 12000.0),
        (None, "TXN3002", "P01", 500.0, None, None, None),
        ("ACC001", "TXN3003", "P01", 200.0, "John Doe", "Savings", 11500.0),
    ]
    misses = enrichment.txn_account_misses(spark, d).collect()
    assert [(r.txn_id, r.reason) for r in misses] == [("TXN3002", "unknown")]


def test_latest_transaction_replaces_the_previous_one(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        accounts=[_account(0, 0, "ACC001", "John Doe", 15000.00, "Savings", "2024-02-09T14:00:00.000")],
        txn=[
            _txn(0, 1, "TXN4001", "TRANSFER", "T01", "1000.00", "ACC001", "2024-02-09 14:00:00", "ATM", "2024-02-09 14:00:05"),
            _txn(1, 2, "TXN4002", "TRANSFER", "T01", "2000.00", "ACC001", "2024-02-09 14:01:00", "ATM", "2024-02-09 14:01:05"),
        ],
    )
    rows = [tuple(r) for r in enrichment.account_latest_txn(spark, d).collect()]
    assert rows == [("ACC001", "ACC001", "John Doe", "Savings", "TXN4002", 2000.0, "2024-02-09 14:01:00")]


def _logins(user, times, payloads=None):
    payloads = payloads or [("iOS", "SUCCESS")] * len(times)
    return [(0, i, t, key(user), login_value(*p)) for i, (t, p) in enumerate(zip(times, payloads))]


def _utc(h, m, s, ms=0):
    return dt.datetime(2024, 2, 9, h, m, s, ms * 1000, tzinfo=dt.timezone.utc)


T57_PAYLOADS = [
    ("iOS", "SUCCESS"),
    ("Android", "SUCCESS"),
    ("iOS", "FAIL"),
    ("iOS", "SUCCESS"),
    ("Android", "SUCCESS"),
    ("iOS", "SUCCESS"),
    ("Android", "FAIL"),
]


def test_tumbling_counts(spark, tmp_tables):
    times = [_utc(10, 8, s) for s in (5, 6, 7, 40, 41, 42, 43)]
    d = write_tables(spark, tmp_tables, logins=_logins("USER04", times, T57_PAYLOADS))
    rows = sorted((r.start_time, r.end_time, r.login_count) for r in logins.logins_tumbling(spark, d).collect())
    assert rows == [("17:08:00", "17:08:30", 3), ("17:08:30", "17:09:00", 4)]


def test_hopping_counts(spark, tmp_tables):
    times = [_utc(9, 53, 35), _utc(9, 53, 47), _utc(9, 54, 55)]
    d = write_tables(spark, tmp_tables, logins=_logins("USER02", times))
    rows = sorted((r.start_time, r.end_time, r.login_count) for r in logins.logins_hopping(spark, d).collect())
    assert rows == [
        ("16:53:10", "16:53:40", 1),
        ("16:53:20", "16:53:50", 2),
        ("16:53:30", "16:54:00", 2),
        ("16:53:40", "16:54:10", 1),
        ("16:54:30", "16:55:00", 1),
        ("16:54:40", "16:55:10", 1),
        ("16:54:50", "16:55:20", 1),
    ]


def test_session_counts_end_at_the_last_login(spark, tmp_tables):
    times = [_utc(10, 1, 40, ms) for ms in (100, 200, 300)] + [_utc(10, 2, 26, ms) for ms in (100, 200, 300, 400)]
    d = write_tables(spark, tmp_tables, logins=_logins("USER03", times, T57_PAYLOADS))
    rows = sorted((r.start_time, r.end_time, r.login_count) for r in logins.logins_session(spark, d).collect())
    assert rows == [("17:01:40", "17:01:40", 3), ("17:02:26", "17:02:26", 4)]
    failures = sorted((r.login_count, r.success_count, r.fail_count) for r in logins.login_session_failures(spark, d).collect())
    assert failures == [(3, 2, 1), (4, 3, 1)]


def test_account_table_applies_deletes_by_log_position(spark, tmp_tables):
    d = write_tables(
        spark,
        tmp_tables,
        accounts=[
            _account(0, 0, "ACC001", "John Doe", 1.0, "Savings", "2024-02-09T10:00:00.000"),
            (0, 1, at(1), key("ACC001"), None),
            _account(2, 2, "ACC002", "Jane Smith", 2.0, "Current", 1707472800000),
            # A late record: older record time, higher offset, so it wins.
            _account(3, -100, "ACC002", "Jane Smith", 3.0, "Current", None, "d"),
        ],
    )
    rows = [tuple(r) for r in accounts.account_snapshot(spark, d).collect()]
    assert rows == [("ACC002", "Jane Smith", 3.0, "Current", None, "d")]
