"""Averages, corrected statements, split deposits, the daily report and the topic archive, with results worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.scans import running_total
from ledgerline.plans import archive, deposits, history, report, transactions
from tests.topics import account_value, at, key, txn_message, write_tables

FIRST_DAY, SECOND_DAY = dt.date(2024, 2, 9), dt.date(2024, 2, 10)
MIDNIGHT = 7 * 3600  # Seconds from the base instant to the end of its day at UTC+7.
HOUR, DAY = 3600, 86400


def _account(offset, seconds, acc, balance, name="Somchai", acc_type="Savings", partition=0):
    value = None if balance is None else account_value(name, balance, acc_type, "2024-02-09T10:00:00.000")
    return (partition, offset, at(seconds), key(acc), value)


def _txn(offset, seconds, acc, amount, txn_type="DEPOSIT", channel="ATM"):
    return (0, offset, at(seconds), txn_message(f"TXN{offset}", txn_type, "D01", str(amount), acc, "2024-02-09 10:00:00", channel, "2024-02-09 10:00:05"))


def test_average_balance_weighs_by_time(spark, tmp_tables):
    d = write_tables(spark, tmp_tables, accounts=[
        _account(0, 0, "A", 100.0),
        _account(1, HOUR, "A", 300.0),
        _account(2, 2 * HOUR, "A", 300.0, name="Somchai J."),
        _account(3, 3 * HOUR, "A", None),
        _account(4, MIDNIGHT - HOUR, "B", 50.0),
        _account(5, MIDNIGHT + HOUR, "B", 80.0),
    ])
    rows = {(r.account_id, r.day): (round(r.average_balance, 6), r.covered_ms) for r in history.account_average_balance(spark, d).collect()}
    assert rows == {
        ("A", FIRST_DAY): (233.333333, 3 * HOUR * 1000),
        ("B", FIRST_DAY): (50.0, HOUR * 1000),
        ("B", SECOND_DAY): (78.75, DAY * 1000),
    }


def test_late_records_correct_a_closed_statement(spark, tmp_tables):
    d = write_tables(
        spark, tmp_tables,
        accounts=[_account(0, 0, "A", 100.0), _account(1, MIDNIGHT, "B", 10.0), _account(2, 60, "A", 150.0), _account(3, MIDNIGHT + 5, "A", 170.0)],
        txn=[_txn(0, MIDNIGHT, "B", 7), _txn(1, 10, "A", 5)],
    )
    rows = [r.asDict() for r in history.account_statement_corrections(spark, d).collect()]
    # The second day opens with the late balance, which was known when that day closed.
    assert rows == [{
        "account_id": "A", "day": FIRST_DAY, "issued_opening_balance": None, "opening_balance": None,
        "issued_closing_balance": 100.0, "closing_balance": 150.0, "issued_change_count": 1, "change_count": 2,
        "issued_txn_count": 0, "txn_count": 1, "issued_txn_amount_total": None, "txn_amount_total": 5.0,
    }]


def test_split_deposits_form_cases(spark, tmp_tables):
    one, two, three = "ACC0000000001", "ACC0000000002", "ACC0000000003"
    d = write_tables(spark, tmp_tables, txn=[
        _txn(0, 0, one, 3000), _txn(1, HOUR, one, 2500), _txn(2, DAY, one, 4000), _txn(3, 2 * DAY, one, 3000),
        _txn(4, 5, two, "4999.9"), _txn(5, 5, two, "0.1"),
        _txn(6, 0, three, 2000), _txn(7, 9, three, "2999.99"), _txn(8, 10, three, 9000), _txn(9, DAY, three, "0.01"),
    ])
    rows = sorted((r.acc_no, r.first_time, r.last_time, r.deposit_count, r.amount_total) for r in deposits.deposit_structuring_cases(spark, d).collect())
    plain = lambda seconds: at(seconds).replace(tzinfo=None)
    assert rows == [(one, plain(0), plain(DAY), 3, 9500.0), (two, plain(5), plain(5), 2, 5000.0)]


def test_running_total_equals_brute_force(spark):
    pick = random.Random(5)
    rows = [(pick.choice("ab"), at(pick.randrange(0, 9000, 50)), pick.randrange(-5, 9)) for _ in range(300)]
    df = running_total(spark.createDataFrame(rows, "k string, t timestamp, v long"), ["k"], "t", "v", "total", block_seconds=600)
    got = sorted((r.k, r.t, r.v, r.total) for r in df.collect())
    assert got == sorted((k, t.replace(tzinfo=None), v, sum(w for l, u, w in rows if l == k and u <= t)) for k, t, v in rows)


def test_report_has_every_subtotal(spark, tmp_tables):
    one, two = "ACC0000000001", "ACC0000000002"
    d = write_tables(
        spark, tmp_tables,
        accounts=[_account(0, 0, one, 1.0, acc_type=" LOAN "), _account(1, 50, one, 1.0, acc_type="Credit")],
        txn=[_txn(0, 10, one, 100), _txn(1, 20, one, 50), _txn(2, 30, two, -20, txn_type="REVERSAL")],
    )
    rows = {(r.channel, r.txn_type, r.account_type): (r.txn_count, r.amount_total, r.account_count) for r in report.txn_business_report(spark, d).collect()}
    deposit, reversal = (2, 150.0, 1), (1, -20.0, 1)
    assert len(rows) == 14
    for channel in ("ATM", None):
        assert rows[channel, None, None] == (3, 130.0, 2)
        for kept in [("DEPOSIT", "Loan"), ("DEPOSIT", None), (None, "Loan")]:
            assert rows[(channel, *kept)] == deposit
        for kept in [("REVERSAL", "Unknown"), ("REVERSAL", None), (None, "Unknown")]:
            assert rows[(channel, *kept)] == reversal


def _manifest(rows):
    return {(r.source, r.day, r._partition): (r.landed_count, r.record_count, r.first_offset, r.last_offset) for r in rows.collect()}


def test_archive_outlives_the_topic(spark, tmp_path):
    root, utc_day = str(tmp_path / "archive"), dt.date(2024, 2, 9)
    early, late, next_day = _txn(0, 0, "A", 1), _txn(1, 5, "A", 2), _txn(2, DAY, "A", 3)
    unreadable = (0, 3, at(1), key("A"), "{")
    first = write_tables(spark, str(tmp_path / "first"), txn=[early, early, next_day], accounts=[unreadable, (1, 0, at(2), None, None)])
    assert _manifest(archive.archive_topics(spark, first, root)) == {
        ("txn_raw", utc_day, 0): (2, 1, 0, 0), ("txn_raw", SECOND_DAY, 0): (1, 1, 2, 2),
        ("account_cdc", utc_day, 0): (1, 1, 3, 3), ("account_cdc", utc_day, 1): (1, 1, 0, 0),
    }
    files = lambda: {f for source in archive.TOPICS for f in archive.archived_topic(spark, root, source).inputFiles()}
    before = files()
    archive.archive_topics(spark, first, root)
    assert files() == before

    # The first record has expired, and one of the same day has arrived.
    second = write_tables(spark, str(tmp_path / "second"), txn=[late, next_day])
    rows = _manifest(archive.archive_topics(spark, second, root))
    assert rows["txn_raw", utc_day, 0] == (1, 2, 0, 1)
    assert rows["account_cdc", utc_day, 0] == (0, 1, 3, 3)
    for source in archive.TOPICS:
        archive.archived_topic(spark, root, source).write.parquet(str(tmp_path / "restored" / f"{source}.parquet"))
    assert transactions.txn_accepted(spark, str(tmp_path / "restored")).agg(F.sum("txn_amt")).first()[0] == 6.0


def test_archive_refuses_altered_records(spark, tmp_path):
    root = str(tmp_path / "archive")
    archive.archive_topics(spark, write_tables(spark, str(tmp_path / "first"), txn=[_txn(0, 0, "A", 1)]), root)
    with pytest.raises(RuntimeError, match="differs from the topic"):
        archive.archive_topics(spark, write_tables(spark, str(tmp_path / "second"), txn=[_txn(0, 0, "A", 2)]), root)
    assert archive.archived_topic(spark, root, "txn_raw").first().raw_message.split("|")[3] == "1"


def test_subtotals_are_combined_where_they_are_made(spark):
    import re

    from ledgerline.plans.report import with_subtotals

    part = lambda name: f"string(id % 3) AS {name}"
    txn = spark.range(9).selectExpr("date_from_unix_date(int(id)) AS day", *map(part, ["channel", "txn_type", "account_type", "acc_no"]), "double(id) AS txn_amt")
    plan = with_subtotals(txn)._jdf.queryExecution().executedPlan().toString()
    # Above the step that copies rows to the levels, only the final groups are shuffled.
    assert re.split("Generate|Expand", plan)[0].count("Exchange") == 1
