"""Gives rows delivered without a key the key of the entry they copy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerqc.session import broadcast_if_small, stage

#: Columns whose values together tell one entry from another where the key is missing.
SAME_ENTRY = ("account_id", "posted_at")


def key_repairs(entries: DataFrame, key: str, same: tuple[str, ...] = SAME_ENTRY) -> DataFrame:
    """``<same>, candidate_keys, repaired_key, keyless_rows`` for every entry shown by a row without a key.

    Rows show the same entry if all columns in ``same`` are equal; a NULL there
    equals nothing, so such rows are left out. ``repaired_key`` is the entry's
    key if its other rows have exactly one. Only keys of entries that lack one
    somewhere are counted, so most rows drop out before the shuffle.
    """
    named = entries.dropna(subset=list(same))
    keyless = stage(named.filter(F.col(key).isNull()).groupBy(*same).agg(F.count(F.lit(1)).alias("keyless_rows")), "keyless-entries")
    keys = (
        named.filter(F.col(key).isNotNull()).select(key, *same)
        .join(broadcast_if_small(keyless.select(*same)), list(same), "left_semi").distinct()
        .groupBy(*same).agg(F.count(F.lit(1)).alias("candidate_keys"), F.min(key).alias("only_key"))
    )
    candidates = F.coalesce("candidate_keys", F.lit(0)).cast("bigint")
    return keyless.join(keys, list(same), "left").select(
        *same, candidates.alias("candidate_keys"), F.when(candidates == 1, F.col("only_key")).alias("repaired_key"), "keyless_rows"
    )


def with_repaired_keys(rows: DataFrame, repairs: DataFrame, key: str, columns: tuple[str, ...] = SAME_ENTRY) -> DataFrame:
    """All rows, with the missing keys that ``repairs`` knows filled in; rows that have a key stay as they are.

    ``columns`` are the names that the compared columns have in ``rows``.
    """
    known = repairs.filter("repaired_key IS NOT NULL")
    same = [rows[own] == known[name] for own, name in zip(columns, repairs.columns)]
    filled = rows.filter(rows[key].isNull()).join(broadcast_if_small(known), same, "left").select(
        *(known["repaired_key"].alias(c) if c == key else rows[c] for c in rows.columns)
    )
    return rows.filter(rows[key].isNotNull()).unionByName(filled)
