"""The tables that can be kept current from the topics, by name.

Each equals the batch job of the same name over all records read so far,
whatever the batches were and in whatever order records arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.changelog import latest_values_with_order
from ledgerline.operators.joins import as_of_join
from ledgerline.operators.windows import windowed_counts
from ledgerline.plans.accounts import LOG_ORDER, PAYLOAD
from ledgerline.plans.enrichment import PAIR_COLUMNS, PAIR_WITHIN_SECONDS, pair
from ledgerline.plans.logins import GAP_SECONDS, merge_sessions
from ledgerline.plans.transactions import HOP, LATEST_TXN_VALUES, RECORD_ORDER, SETTLEMENT_ACCOUNT, VELOCITY_THRESHOLD, WINDOW
from ledgerline.sources.stored import BUCKET, HASHES, StoredTables, bucket_of, day_number, hash_part
from ledgerline.sources.transactions import TXN_FIELDS
from ledgerline.streaming.changelog import batch_writer
from ledgerline.streaming.tables import KeptTable, NewRecords, Update

#: Balances are added and taken away again, so their sum is kept exact.
MONEY = "decimal(38,9)"


def _by_account(new: NewRecords) -> DataFrame:
    return new.transactions.where(F.col("acc_no").isNotNull())


def _counts_and_totals() -> dict:
    return {"txn_count": F.lit(1).cast("long"), "amount_total": F.col("txn_amt")}


txn_count_per_account = KeptTable(
    keys=["acc_no"],
    summary=lambda new: _by_account(new).groupBy("acc_no").agg(F.count(F.lit(1)).alias("txn_count")),
    combine={"txn_count": "sum(txn_count)"},
    row={"txn_count": "txn_count"},
)

txn_amount_total_per_account = KeptTable(
    keys=["acc_no"],
    summary=lambda new: _by_account(new).groupBy("acc_no").agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amt").alias("amount_total")),
    combine={"txn_count": "sum(txn_count)", "amount_total": "sum(amount_total)"},
    row={"txn_count": "txn_count", "amount_total": "amount_total"},
)


def _account_windows(slide: str | None, shown: str = "true") -> KeptTable:
    return KeptTable(
        keys=["acc_no", "window_start"],
        summary=lambda new: windowed_counts(_by_account(new), ["acc_no"], "_rowtime", WINDOW, _counts_and_totals(), slide),
        combine={"window_end": "max(window_end)", "txn_count": "sum(txn_count)", "amount_total": "sum(amount_total)"},
        row={c: c for c in ("window_end", "txn_count", "amount_total")},
        shown=shown,
        time="window_start",
    )


def _login_windows(slide: str | None) -> KeptTable:
    return KeptTable(
        keys=["user_id", "window_start"],
        summary=lambda new: windowed_counts(new.logins, ["user_id"], "_rowtime", WINDOW, {"login_count": F.lit(1).cast("long")}, slide),
        combine={"window_end": "max(window_end)", "login_count": "sum(login_count)"},
        row={c: c for c in ("window_end", "login_count")},
        time="window_start",
    )


def _last(column: str, order: str) -> dict:
    return {column: f"max_by({column}, {order})", order: f"max({order})"}


def _latest_values(new: NewRecords) -> DataFrame:
    return latest_values_with_order(_by_account(new), ["acc_no"], RECORD_ORDER, list(LATEST_TXN_VALUES))


_LATEST = {k: v for c in LATEST_TXN_VALUES for k, v in _last(c, f"{c}__ord").items()}

latest_txn_per_account = KeptTable(
    keys=["acc_no"], summary=_latest_values, combine=_LATEST, row={out: c for c, out in LATEST_TXN_VALUES.items()}
)


def _last_row(rows: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """The last row of each key as ``last``, and its place as ``at``."""
    place = F.struct(*order)
    return rows.groupBy(key).agg(F.max_by(F.struct(*values), place).alias("last"), F.max(place).alias("at"))


_BY_ID = TXN_FIELDS[1:] + ["_partition", "_offset"]
txn_latest_by_id = KeptTable(
    keys=["txn_id"],
    summary=lambda new: _last_row(new.transactions.where(F.col("txn_id").isNotNull()), "txn_id", RECORD_ORDER, _BY_ID),
    combine=_last("last", "at"),
    row={c: f"last.{c}" for c in _BY_ID},
)

account_snapshot = KeptTable(
    keys=["account_id"],
    summary=lambda new: _last_row(new.accounts, "account_id", LOG_ORDER, [*PAYLOAD, "deleted"]),
    combine=_last("last", "at"),
    row={c: f"last.{c}" for c in PAYLOAD},
    shown="NOT last.deleted",
)


def _moved_balances(new: NewRecords) -> DataFrame:
    """What changed account rows add to each type, and what they take away from the one they had."""
    sides = F.array(*[F.struct(F.col(side).alias("row"), F.lit(sign).alias("sign")) for side, sign in (("before", -1), ("after", 1))])
    moved = new.changes_of["account_snapshot"].select(F.inline(sides)).where(F.col("row").isNotNull())
    balance = F.col("row.account_balance").try_cast(MONEY)
    return moved.groupBy(F.col("row.account_type").alias("account_type")).agg(
        F.sum("sign").alias("accounts"), F.sum(F.when(balance.isNotNull(), F.col("sign"))).alias("balances"), F.sum(balance * F.col("sign")).cast(MONEY).alias("total")
    )


#: Needs ``account_snapshot`` before it: only that table knows the row that a change replaces.
account_balance_total_per_type = KeptTable(
    keys=["account_type"],
    summary=_moved_balances,
    combine={"accounts": "sum(accounts)", "balances": "sum(balances)", "total": f"CAST(sum(total) AS {MONEY})"},
    row={"account_count": "accounts", "balance_total": "CASE WHEN balances > 0 THEN CAST(total AS DOUBLE) END"},
    shown="accounts > 0",
)


def latest_beside_account(how: str) -> KeptTable:
    """The latest transaction of each account number beside the current account row.

    ``how`` is the kind of join.  A row that no longer belongs to the result,
    say because its account was deleted, leaves it.
    """

    def summary(new: NewRecords) -> DataFrame:
        accounts = _last_row(new.accounts, "account_id", LOG_ORDER, ["account_name", "account_type", "deleted"])
        latest = _latest_values(new).withColumnRenamed("acc_no", "_key").withColumn("has_txn", F.lit(True))
        both = latest.unionByName(accounts.withColumnRenamed("account_id", "_key"), allowMissingColumns=True)
        return both.groupBy("_key").agg(*[F.expr(c).alias(n) for n, c in combine.items()])

    combine = _LATEST | {"has_txn": "max(has_txn)"} | _last("last", "at")
    txn, live = "coalesce(has_txn, false)", "coalesce(NOT last.deleted, false)"
    return KeptTable(
        keys=["_key"],
        summary=summary,
        combine=combine,
        row={
            "acc_no": f"CASE WHEN {txn} THEN _key END",
            "account_id": f"CASE WHEN {live} THEN _key END",
            "account_name": f"CASE WHEN {live} THEN last.account_name END",
            "account_type": f"CASE WHEN {live} THEN last.account_type END",
            "latest_txn_id": "txn_id",
            "latest_txn_amt": "txn_amt",
            "latest_txn_dt": "txn_dt",
        },
        shown={"left": txn, "inner": f"{txn} AND {live}", "right": live, "full": f"{txn} OR {live}"}[how],
    )


# Sessions ------------------------------------------------------------------------


@dataclass(frozen=True)
class KeptSessions:
    """Each user's login sessions, open ones included.

    A session lies in the buckets of all days it covers, so a login finds the
    sessions near it by its own day, and a day's buckets hold no older ones.
    Merging cuts time into short pieces: no task gets all logins of a user.
    """

    keys: tuple = ("user_id", "window_start")
    gap_seconds: int = GAP_SECONDS

    def update(self, store: StoredTables, name: str, version: int, state: dict, new: NewRecords) -> Update:
        columns = ["user_id", "window_start", "window_end", "login_count"]
        gap = F.expr(f"INTERVAL {self.gap_seconds} SECONDS")
        near = F.array_distinct(F.array(*[bucket_of(F.col("user_id"), day_number(t)) for t in (F.col("_rowtime") - gap, F.col("_rowtime") + gap)]))
        logins = new.logins.select("user_id", "_rowtime", "_partition", "_offset").persist()
        buckets = [r[0] for r in logins.select(F.explode(near)).distinct().collect()]
        stored = store.read(name, buckets, state)
        before = None if stored is None else stored.select(*columns).distinct()
        merged = merge_sessions(before, logins).select(*columns)
        signed = merged.withColumn("sign", F.lit(1))
        if before is not None:
            signed = signed.unionByName(before.withColumn("sign", F.lit(-1)))
        moved = signed.groupBy(*columns).agg(F.sum("sign").alias("sign")).where("sign <> 0").persist()

        days = F.sequence(day_number(F.col("window_start")), day_number(F.col("window_end")))
        placed = moved.withColumn(BUCKET, F.explode(F.transform(days, lambda d: (d * HASHES + hash_part(F.col("user_id"))).cast("int"))))
        touched = [r[0] for r in placed.select(BUCKET).distinct().collect()]
        logins.unpersist()
        rows = placed.where("sign > 0").select(*columns, BUCKET, F.lit(True).alias("_changed"))
        kept = store.read(name, touched, state)
        if kept is not None:
            # Files say which day of a session they hold by their folder, whose name is not a column here.
            day = F.explode(F.transform(days, lambda d: (d * HASHES + hash_part(F.col("user_id"))).cast("int")))
            kept = kept.select(*columns).distinct().withColumn(BUCKET, day).where(F.col(BUCKET).isin(touched))
            gone = placed.where("sign < 0").select(*columns, BUCKET)
            rows = rows.unionByName(kept.join(gone, [*columns, BUCKET], "left_anti").withColumn("_changed", F.lit(False)))
        written = store.write(name, version, rows, list(self.keys))
        side = lambda sign: F.first(F.when(F.col("sign") == sign, F.struct(*columns)), ignorenulls=True)
        return Update(written, touched, moved.groupBy(*self.keys).agg(side(-1).alias("before"), side(1).alias("after")))

    def rows(self, store: StoredTables, name: str, stored: DataFrame | None = None) -> DataFrame | None:
        stored = store.read(name) if stored is None else stored
        return stored if stored is None else stored.select("user_id", "window_start", "window_end", "login_count").distinct()


@dataclass(frozen=True)
class Followed:
    """A kept table whose changes also go to ``folder``, as rows: replaced ones with ``retract``, then their successors."""

    table: KeptTable | KeptSessions
    folder: str

    @property
    def keys(self) -> list[str]:
        return self.table.keys

    def update(self, store: StoredTables, name: str, version: int, state: dict, new: NewRecords) -> Update:
        update = self.table.update(store, name, version, state, new)
        sides = F.array(*[F.struct(F.col(side).alias("row"), F.lit(side == "before").alias("retract")) for side in ("before", "after")])
        rows = update.changes.select(F.inline(sides)).where(F.col("row").isNotNull()).select("row.*", "retract")
        batch_writer(self.folder)(rows, version)
        return update


# Pairs of account changes and transactions -------------------------------------------

_PAIR_KEY = ("acc_partition", "acc_offset", "txn_partition", "txn_offset")
_PAIR_SIDES = {
    "change": ["account_id", "account_name", "account_balance", "account_type", "update_ts", "deleted", *RECORD_ORDER],
    "txn": ["acc_no", "txn_id", "txn_code", "txn_amt", "txn_type", "update_ts", *RECORD_ORDER],
}


@dataclass(frozen=True)
class KeptPairs:
    """Account changes and transactions within 30 seconds, for any kind of outer join.

    A record without a partner is a row of its own, and leaves the table when
    a partner arrives, however late.  Both inputs are kept by day; a batch
    joins only the days around its records, with and without them, and what
    differs is the change.
    """

    how: str = "inner"
    keys: tuple = _PAIR_KEY

    def update(self, store: StoredTables, name: str, version: int, state: dict, new: NewRecords) -> Update:
        sides = {"change": new.accounts, "txn": new.transactions}
        rows = None
        for side, frame in sides.items():
            kept = F.struct(*_PAIR_SIDES[side]).alias(side)
            one = frame.select(F.col(_PAIR_SIDES[side][0]).alias("key"), F.col("_rowtime").alias("time"), kept)
            rows = one if rows is None else rows.unionByName(one, allowMissingColumns=True)
        rows = rows.persist()
        own = bucket_of(F.col("key"), day_number(F.col("time")))
        # A new record changes whether its partners are alone, and their partners are up to twice as far away.
        reach = F.expr(f"INTERVAL {2 * PAIR_WITHIN_SECONDS} SECONDS")
        around = F.array(*[bucket_of(F.col("key"), day_number(t)) for t in (F.col("time") - reach, F.col("time") + reach)])
        buckets = [r[0] for r in rows.select(F.explode(around)).distinct().collect()]
        touched = [r[0] for r in rows.select(own).distinct().collect()]

        def paired(found: DataFrame) -> DataFrame:
            return pair(*[found.where(F.col(side).isNotNull()).select(f"{side}.*") for side in _PAIR_SIDES], self.how)

        before = store.read(name, buckets, state)
        signed = paired(rows if before is None else before.unionByName(rows)).withColumn("sign", F.lit(1))
        stored = rows
        if before is not None:
            signed = signed.unionByName(paired(before).withColumn("sign", F.lit(-1)))
            stored = store.read(name, touched, state).unionByName(rows)
        written = store.write(name, version, stored.withColumn(BUCKET, own), ["key", "time"])
        row = F.struct(*PAIR_COLUMNS)
        side = lambda sign: F.first(F.when(F.col("sign") == sign, row), ignorenulls=True)
        changes = signed.groupBy(*self.keys).agg(side(-1).alias("before"), side(1).alias("after"))
        return Update(written, touched, changes.where(~F.equal_null("before", "after")))

    def rows(self, store: StoredTables, name: str) -> DataFrame | None:
        stored = store.read(name)
        return stored if stored is None else pair(*[stored.where(F.col(side).isNotNull()).select(f"{side}.*") for side in _PAIR_SIDES], self.how)


# Enrichment as records arrive --------------------------------------------------------


@dataclass(frozen=True)
class ArrivalEnrichment:
    """Accepted transactions with the account row known when they arrived.

    A transaction sees account changes of its own landing interval up to its
    record time, and otherwise the account's row by log position from earlier
    ones; later arrivals never alter it.  It needs ``account_snapshot`` after
    it: what that table held before the interval is the earlier state.
    """

    keys: tuple = ("_partition", "_offset")

    def update(self, store: StoredTables, name: str, version: int, state: dict, new: NewRecords) -> Update:
        values = ["account_name", "account_type", "account_balance", "deleted"]
        known = new.accounts.select("account_id", "_rowtime", "_offset", *values)
        stored = store.read("account_snapshot", None, state)
        if stored is not None:
            earlier = F.timestamp_micros(F.lit(0)).alias("_rowtime")
            stored = stored.select("account_id", earlier, F.col("at._offset").alias("_offset"), *[F.col(f"last.{c}").alias(c) for c in values])
            known = known.join(stored.select("account_id", F.col("_offset").alias("_newest")), "account_id", "left")
            known = known.where(F.coalesce(F.col("_offset") > F.col("_newest"), F.lit(True))).drop("_newest").unionByName(stored)
        events = new.transactions.select("txn_id", "txn_code", "txn_amt", "acc_no", "_partition", "_offset", "_rowtime")
        found = as_of_join(events, known, "acc_no", "account_id", "_rowtime", "_rowtime", "_offset", values)
        live = F.coalesce(~F.col("_match.deleted"), F.lit(False))
        fields = {"join_key": F.when(live, F.col("acc_no")), "txn_id": F.col("txn_id"), "txn_code": F.col("txn_code"), "txn_amt": F.col("txn_amt")}
        fields |= {c: F.when(live, F.col(f"_match.{c}")) for c in values[:-1]}
        rows = found.select("_partition", "_offset", F.struct(*[c.alias(n) for n, c in fields.items()]).alias("after"))
        rows = rows.select(*self.keys, F.lit(None).cast(rows.schema["after"].dataType).alias("before"), "after")
        return Update(None, [], rows)


TABLES: dict[str, KeptTable | KeptSessions | KeptPairs] = dict(
    txn_count_per_account=txn_count_per_account,
    txn_amount_total_per_account=txn_amount_total_per_account,
    txn_tumbling_per_account=_account_windows(None),
    txn_hopping_per_account=_account_windows(HOP),
    txn_velocity_alerts=_account_windows(HOP, f"txn_count > {VELOCITY_THRESHOLD} AND acc_no NOT IN ('{SETTLEMENT_ACCOUNT}', '')"),
    txn_latest_by_id=txn_latest_by_id,
    latest_txn_per_account=latest_txn_per_account,
    account_snapshot=account_snapshot,
    account_balance_total_per_type=account_balance_total_per_type,
    account_latest_txn=latest_beside_account("left"),
    account_latest_txn_inner=latest_beside_account("inner"),
    account_latest_txn_right=latest_beside_account("right"),
    account_latest_txn_full=latest_beside_account("full"),
    logins_tumbling=_login_windows(None),
    logins_hopping=_login_windows(HOP),
    logins_session=KeptSessions(),
    account_txn_correlated=KeptPairs("inner"),
    account_txn_stream_left=KeptPairs("left"),
    account_txn_stream_right=KeptPairs("right"),
    account_txn_stream_full=KeptPairs("full"),
)
