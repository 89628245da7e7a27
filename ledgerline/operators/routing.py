"""Predicates that route parsed transactions, and fan-out to branches.

The accept and reject rules are independent, not an if/else: an ordinary
id sent from Mobile satisfies both, a restricted id from Mobile only the
reject rule, and a row whose channel is NULL can satisfy neither.  Both
use SQL three-valued logic, and ``where`` drops a row whose rule is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Transaction ids reserved for test traffic.
RESTRICTED_IDS = ("000000", "999999")
# The channel whose transactions go to the reject stream (exact text).
REJECT_CHANNEL = "Mobile"


def accept_rule(txn_id: Column | None = None, channel: Column | None = None) -> Column:
    txn_id = F.col("txn_id") if txn_id is None else txn_id
    channel = F.col("channel") if channel is None else channel
    return ~txn_id.isin(*RESTRICTED_IDS) | (channel != F.lit(REJECT_CHANNEL))


def reject_rule(channel: Column | None = None) -> Column:
    channel = F.col("channel") if channel is None else channel
    return channel == F.lit(REJECT_CHANNEL)


def fan_out(df: DataFrame, branches: dict[str, Column], name: str = "branch") -> DataFrame:
    """One output row per input row and branch whose predicate holds.

    The input is read once: each row carries the list of branches it
    belongs to and is exploded, instead of filtering the input once per
    branch (which would scan and parse it once per branch).
    """
    tags = F.array(*[F.when(pred, F.lit(label)) for label, pred in branches.items()])
    return df.withColumn(name, F.explode(F.filter(tags, lambda t: t.isNotNull())))
