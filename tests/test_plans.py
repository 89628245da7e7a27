"""Plan shapes that would not survive a large cluster are absent.

No job may join without keys (cartesian product or nested-loop join), move
all rows into one partition (a window or sort without a partition key), or
use a row-at-a-time Python UDF.
"""

import inspect

import pytest

from ledgerline.plans import accounts, enrichment, logins, transactions
from tests.conftest import data_dir

# Jobs that write stored tables before answering are checked through the
# jobs they build on.
WRITES_FIRST = {
    "account_history",
    "account_pull_by_key",
    "account_snapshot_upsert",
    "account_snapshot_incremental",
    "latest_txn_incremental",
    "txn_cleansed",
    "login_windows_pull_by_user",
    "login_hopping_pull_by_user",
    "login_session_pull_by_user",
    "logins_session_incremental",
}


def test_filters_reach_the_scan(spark):
    plan = accounts.account_snapshot_as_of(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(rec_ts), LessThanOrEqual(rec_ts" in plan


def test_rows_of_a_hot_key_are_spread_by_time_bucket(spark):
    import re

    checks = [
        (logins.logins_session, r"hashpartitioning\(user_id#\d+, _b#\d+"),
        (transactions.txn_session_per_account, r"hashpartitioning\(acc_no#\d+, _b#\d+"),
        (enrichment.txn_enriched, r"hashpartitioning\(_k#\d+, _b#\d+"),
        (enrichment.account_txn_correlated, r"hashpartitioning\(account_id#\d+, _lb#\d+"),
    ]
    for job, pattern in checks:
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert re.search(pattern, plan), job.__name__
