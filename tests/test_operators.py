"""Operators checked against brute-force versions on made-up rows.

The rows have one hot key holding most of the data, times on and near
bucket edges, gaps of exactly the session gap and one millisecond more, and
ties.  Buckets are set much smaller than usual so that runs, sessions and
join bands cross many bucket edges.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.joins import as_of_join, interval_join
from ledgerline.operators.scans import previous_value, running_max_before
from ledgerline.operators.windows import sessionize

EPOCH = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)


def _times(rng, n, step_choices):
    t, out = 0, []
    for _ in range(n):
        t += rng.choice(step_choices)
        out.append(t)
    return out


def _ts(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def _events(seed=7):
    rng = random.Random(seed)
    steps = [0, 1, 500, 29_999, 30_000, 30_001, 45_000, 120_000]
    rows = []
    for key, n in (("HOT", 400), ("a", 25), ("b", 10), (None, 5)):
        for ms in _times(rng, n, steps):
            rows.append((key, _ts(ms), rng.choice([1.5, None, -2.0])))
    return rows


def brute_sessions(rows, gap_ms):
    by_key = defaultdict(list)
    for k, t, v in rows:
        by_key[k].append((t, v))
    out = set()
    for k, items in by_key.items():
        items.sort(key=lambda x: x[0])
        cur = None
        for t, v in items:
            if cur is None or (t - cur[1]).total_seconds() * 1000 > gap_ms:
                if cur:
                    out.add((k, cur[0], cur[1], cur[2], cur[3]))
                cur = [t, t, 0, None]
            cur[1] = t
            cur[2] += 1
            if v is not None:
                cur[3] = (cur[3] or 0.0) + v
        out.add((k, cur[0], cur[1], cur[2], cur[3]))
    return out


@pytest.mark.parametrize("bucket_seconds", [7, 60, 3600])
def test_sessionize_matches_brute_force(spark, bucket_seconds):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t timestamp, v double")
    got = sessionize(df, ["k"], "t", 30, {"n": F.lit(1).cast("long"), "s": F.col("v")}, bucket_seconds=bucket_seconds)
    result = {(r.k, r.window_start.replace(tzinfo=dt.timezone.utc), r.window_end.replace(tzinfo=dt.timezone.utc), r.n, r.s) for r in got.collect()}
    assert result == brute_sessions(rows, 30_000)


def test_sessionize_merges_stored_intervals(spark):
    # Two stored sessions 50 s apart are joined by a new point between them.
    rows = [("u", _ts(0), _ts(10_000), 2), ("u", _ts(60_000), _ts(61_000), 3), ("u", _ts(35_000), _ts(35_000), 1)]
    df = spark.createDataFrame(rows, "k string, s timestamp, e timestamp, n long")
    got = sessionize(df, ["k"], "s", 30, {"n": F.col("n")}, end="e", bucket_seconds=5).collect()
    assert [(r.window_start, r.window_end, r.n) for r in got] == [
        (_ts(0).replace(tzinfo=None), _ts(61_000).replace(tzinfo=None), 6)
    ]


def _table_and_events(seed=11):
    rng = random.Random(seed)
    table, events = [], []
    offset = 0
    for key in ("HOT", "x", "y"):
        for ms in _times(rng, 60 if key == "HOT" else 8, [0, 1, 700, 5_000, 20_000]):
            offset += 1
            table.append((key, _ts(ms), offset, f"{key}-{offset}", rng.random() < 0.1))
    for i, key in enumerate(rng.choice(["HOT", "HOT", "x", "y", "z", None]) for _ in range(300)):
        events.append((i, key, _ts(rng.randrange(0, 400_000))))
    # Events at exactly the time of table records see them.
    for j, (key, t, _, _, _) in enumerate(table[:20]):
        events.append((1000 + j, key, t))
    return table, events


def brute_as_of(table, events):
    out = {}
    for eid, key, t in events:
        cands = [r for r in table if r[0] == key and key is not None and r[1] <= t]
        best = max(cands, key=lambda r: (r[1], r[2])) if cands else None
        known = any(r[0] == key for r in table) if key is not None else False
        out[eid] = (best[3] if best else None, known)
    return out


@pytest.mark.parametrize("bucket_seconds", [3, 60])
def test_as_of_join_matches_brute_force(spark, bucket_seconds):
    table, events = _table_and_events()
    t_df = spark.createDataFrame(table, "tk string, tt timestamp, o long, payload string, deleted boolean")
    e_df = spark.createDataFrame(events, "eid int, ek string, et timestamp")
    got = as_of_join(e_df, t_df, "ek", "tk", "et", "tt", "o", ["payload", "deleted"], bucket_seconds=bucket_seconds)
    rows = got.collect()
    assert len(rows) == len(events)
    result = {r.eid: (r["_match"]["payload"] if r["_match"] else None, r["_key_known"]) for r in rows}
    assert result == brute_as_of(table, events)


def _pairs_input(seed=5):
    rng = random.Random(seed)
    left, right = [], []
    for i in range(120):
        left.append((i, rng.choice(["HOT", "HOT", "p", None]), _ts(rng.randrange(0, 300_000))))
    for j in range(150):
        right.append((j, rng.choice(["HOT", "p", "q", None]), _ts(rng.randrange(0, 300_000))))
    # Partners exactly 30.000 s and 30.001 s away, on both sides.
    left += [(900, "edge", _ts(100_000)), (901, "edge2", _ts(200_000))]
    right += [(900, "edge", _ts(130_000)), (901, "edge", _ts(70_000)), (902, "edge2", _ts(230_001)), (903, "edge2", _ts(169_999))]
    return left, right


def brute_pairs(left, right, how, within_ms=30_000):
    pairs = set()
    for li, lk, lt in left:
        for ri, rk, rt in right:
            if lk is not None and lk == rk and abs((rt - lt).total_seconds() * 1000) <= within_ms:
                pairs.add((li, ri))
    out = set(pairs)
    if how in ("left", "full"):
        out |= {(li, None) for li, _, _ in left if li not in {p[0] for p in pairs}}
    if how in ("right", "full"):
        out |= {(None, ri) for ri, _, _ in right if ri not in {p[1] for p in pairs}}
    return out


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("bucket_seconds", [None, 7])
def test_interval_join_matches_brute_force(spark, how, bucket_seconds):
    left, right = _pairs_input()
    l_df = spark.createDataFrame(left, "li int, lk string, lt timestamp")
    r_df = spark.createDataFrame(right, "ri int, rk string, rt timestamp")
    got = interval_join(l_df, r_df, "lk", "rk", "lt", "rt", 30, how, bucket_seconds)
    rows = [(r.li, r.ri) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_pairs(left, right, how)
    assert (900, 900) in rows and (901, 903) not in rows


def test_interval_join_needs_a_bound(spark):
    df = spark.createDataFrame([(1, "a", _ts(0))], "i int, k string, t timestamp")
    with pytest.raises(ValueError):
        interval_join(df, df.toDF("j", "k2", "t2"), "k", "k2", "t", "t2", None)
    with pytest.raises(ValueError):
        interval_join(df, df.toDF("j", "k2", "t2"), "k", "k2", "t", "t2", 30, "cross")


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(p, o, _ts(rng.randrange(0, 10_000_000))) for p in range(3) for o in rng.sample(range(0, 10**9), 200)]
    df = spark.createDataFrame(rows, "p int, o long, t timestamp")
    got = {(r.p, r.o): r.m for r in running_max_before(df, "p", "o", "t", "m", rows_per_block=17).collect()}
    for p, o, t in rows:
        earlier = [t2 for p2, o2, t2 in rows if p2 == p and o2 < o]
        expected = max(earlier).replace(tzinfo=None) if earlier else None
        assert got[(p, o)] == expected


def test_previous_value_matches_brute_force(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["HOT", "HOT", "k1", "k2"]), o, rng.random() < 0.3) for o in rng.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "k string, o long, d boolean").withColumn("blk", F.floor(F.col("o") / 997))
    got = {r.o: (r.prev, r.prev_exists) for r in previous_value(df, ["k"], ["o"], "d", "prev", "blk").collect()}
    for k, o, _ in rows:
        earlier = sorted((o2, d2) for k2, o2, d2 in rows if k2 == k and o2 < o)
        expected = (earlier[-1][1], True) if earlier else (None, False)
        assert got[o] == expected


def test_copies_count_once_inside_sessions_as_of_and_scans(spark):
    rows = _events(seed=21)
    ids = [(k, t, v, i % 2, i) for i, (k, t, v) in enumerate(rows)]
    # Every fifth row delivered twice, as an at-least-once connector would.
    with_copies = ids + ids[::5]
    df = spark.createDataFrame(with_copies, "k string, t timestamp, v double, p int, o long")
    got = sessionize(
        df, ["k"], "t", 30, {"n": F.lit(1).cast("long"), "s": F.col("v")}, bucket_seconds=11, distinct_on=["p", "o"]
    )
    result = {(r.k, r.window_start.replace(tzinfo=dt.timezone.utc), r.window_end.replace(tzinfo=dt.timezone.utc), r.n, r.s) for r in got.collect()}
    assert result == brute_sessions(rows, 30_000)

    table, events = _table_and_events(seed=4)
    t_df = spark.createDataFrame(table + table[::3], "tk string, tt timestamp, o long, payload string, deleted boolean")
    e_df = spark.createDataFrame(events + events[::4], "eid int, ek string, et timestamp")
    joined = as_of_join(e_df, t_df, "ek", "tk", "et", "tt", "o", ["payload", "deleted"], bucket_seconds=5, distinct_on=["eid"])
    out = joined.collect()
    assert sorted(r.eid for r in out) == sorted(e[0] for e in events)
    assert {r.eid: (r["_match"]["payload"] if r["_match"] else None, r["_key_known"]) for r in out} == brute_as_of(table, events)

    scan_rows = [(0, o, _ts(o * 7 % 1000)) for o in range(50)]
    s_df = spark.createDataFrame(scan_rows + scan_rows[::2], "p int, o long, t timestamp")
    scanned = running_max_before(s_df, "p", "o", "t", "m", rows_per_block=8).collect()
    assert sorted(r.o for r in scanned) == list(range(50))


@pytest.mark.parametrize("how", ["inner", "full"])
def test_interval_join_drops_copies_inside_its_partitioning(spark, how):
    left, right = _pairs_input(seed=8)
    l_df = spark.createDataFrame(left + left[::3], "li int, lk string, lt timestamp")
    r_df = spark.createDataFrame(right + right[::2], "ri int, rk string, rt timestamp")
    got = interval_join(l_df, r_df, "lk", "rk", "lt", "rt", 30, how, drop_copies=True)
    rows = [(r.li, r.ri) for r in got.collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_pairs(left, right, how)


def test_previous_value_drops_copies(spark):
    rows = [("k", o, o % 3 == 0) for o in range(40)]
    df = spark.createDataFrame(rows + rows[::4], "k string, o long, d boolean").withColumn("blk", F.floor(F.col("o") / 7))
    got = previous_value(df, ["k"], ["o"], "d", "prev", "blk", drop_copies=True).collect()
    assert sorted(r.o for r in got) == list(range(40))
    assert all(r.prev == ((r.o - 1) % 3 == 0) for r in got if r.o > 0)


def test_join_entry_point_rejects_meaningless_joins(spark):
    from ledgerline.operators.joins import join

    s = spark.createDataFrame([(1, "a", _ts(0))], "i int, k string, t timestamp")
    t = spark.createDataFrame([("a", _ts(0), 1, "x")], "tk string, tt timestamp, o long, p string")
    with pytest.raises(ValueError):
        join(s, s.toDF("j", "k2", "t2"), "stream_stream", "inner", "k", "k2")
    with pytest.raises(ValueError):
        join(s, t, "stream_table", "right", "k", "tk", times=("t", "tt"), table_order="o", table_columns=["p"])
    with pytest.raises(ValueError):
        join(s, t, "table_table", "left", "k", "tk", within_seconds=30)
    got = join(s, t, "stream_table", "inner", "k", "tk", times=("t", "tt"), table_order="o", table_columns=["p"]).collect()
    assert [(r.i, r["_match"]["p"]) for r in got] == [(1, "x")]
    pairs = join(s, s.toDF("j", "k2", "t2"), "stream_stream", "inner", "k", "k2", within_seconds=30, times=("t", "t2"))
    assert pairs.count() == 1
