"""Whether reversals take back exactly what the original entry booked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerqc.operators.dedupe import keep_latest
from ledgerqc.operators.graph import reversal_chain_roots
from ledgerqc.session import broadcast_if_small, stage


def reversal_balances(ledger: DataFrame, corrections: DataFrame, key: str = "entry_id") -> DataFrame:
    """``root_entry_id, reversals, original_amount, net_amount, balanced``, one row for each reversed original.

    Entries are the latest delivered versions and the rows of ``corrections``,
    which win where both have a key. Reversals of reversals count towards the
    entry at the end of their chain; chains that run in a circle are left out.
    ``net_amount`` sums the original and all its reversals, debits less credits.
    It is NULL if the original was never delivered, or if any of these entries
    has no amount or another direction.
    """
    columns = [key, "reversal_of", "direction", "amount"]
    tags = [c for c in ledger.columns if c in ("filename", "source_date", "row_in_file")]
    latest = keep_latest(ledger.filter(F.col(key).isNotNull()).select(*columns, *tags), key).select(*columns)
    booked = corrections.select(*columns)
    others = latest.join(broadcast_if_small(booked.select(key)), key, "left_anti")
    signed = F.when(F.col("direction") == "D", F.col("amount")).when(F.col("direction") == "C", -F.col("amount"))
    entries = stage(booked.unionByName(others).select(key, "reversal_of", "amount", signed.alias("signed")), "entries")
    roots = reversal_chain_roots(entries, key).filter("root_entry_id IS NOT NULL").select(key, "root_entry_id")
    sums = stage(
        entries.join(roots, key).groupBy("root_entry_id").agg(
            F.count(F.lit(1)).alias("reversals"), F.sum("signed").alias("taken_back"),
            F.count_if(F.col("signed").isNull()).alias("unclear"),
        ),
        "reversal-sums",
    )
    originals = entries.select(F.col(key).alias("root_entry_id"), F.col("amount").alias("original_amount"), "signed")
    net = F.when(F.col("unclear") == 0, (F.col("signed") + F.col("taken_back")).cast("decimal(28,2)"))
    return sums.join(originals, "root_entry_id", "left").select(
        "root_entry_id", "reversals", "original_amount", net.alias("net_amount"), (net == 0).alias("balanced")
    )
