"""Entries that were probably posted twice under different keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerqc.operators.dedupe import keep_latest

_SAME = ["account_id", "direction", "amount", "currency"]


def double_postings(ledger: DataFrame, key: str = "entry_id", within: timedelta = timedelta(hours=24)) -> DataFrame:
    """Groups of two or more entries that share account, direction, amount and currency and follow each other closely.

    ``account_id, direction, amount, currency, first_posted_at, last_posted_at, entry_ids``

    A group goes on while the next entry is posted at most ``within`` after the
    one before, so it can last longer than that. Only the latest version of each
    entry counts, and entries without a key or any of the compared values are
    left out. Currency codes compare in upper case without outer white space.

    Times are first cut into slots as long as ``within``. Entries in one slot
    always belong together, so they are merged before the shuffle, and only
    slots are put in order. An account that holds a large share of all entries
    thus costs one row for each slot and amount.
    """
    columns = [key, "account_id", "direction", "amount", "currency", "posted_at"]
    named = ledger.filter(F.col(key).isNotNull())
    latest = keep_latest(named.select(*columns, *(c for c in named.columns if c in ("filename", "source_date", "row_in_file"))), key)
    entries = latest.select(
        F.col(key).alias("entry_id"), "account_id", "direction", "amount", "posted_at",
        F.upper(F.btrim("currency", F.lit(" \t\r\n\x0b\x0c"))).alias("currency"),
    ).dropna(subset=["direction", "amount", "currency", "posted_at"])
    slots = entries.groupBy(*_SAME, _slot("posted_at", within).alias("slot")).agg(
        F.min("posted_at").alias("first"), F.max("posted_at").alias("last"), F.collect_list("entry_id").alias("ids")
    )
    in_order = Window.partitionBy(*_SAME).orderBy("slot")
    apart = F.coalesce(F.col("first") - F.lag("last").over(in_order) > F.lit(within), F.lit(False))
    groups = slots.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(in_order))
    return (
        groups.groupBy(*_SAME, "group")
        .agg(
            F.min("first").alias("first_posted_at"), F.max("last").alias("last_posted_at"),
            F.sort_array(F.flatten(F.collect_list("ids"))).alias("entry_ids"),
        )
        .filter(F.size("entry_ids") > 1)
        .drop("group")
    )


def _slot(time: str, width: timedelta) -> Column:
    """Number of the slot that a time is in; times in one slot are less than ``width`` apart."""
    days = F.unix_date(F.col(time).cast("date")).cast("bigint")
    seconds = days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    return F.floor(seconds / max(int(width.total_seconds()), 1))
