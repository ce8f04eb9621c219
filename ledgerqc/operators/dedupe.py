"""Duplicate removal: keep the latest delivery of each key, and its bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE, valid_date
from ledgerqc.operators.duplicates import APPEARANCES, key_profile

_RANK = "_delivery_rank"


def latest_first(df: DataFrame) -> list[Column]:
    """Latest valid date first (undated last), then filename and position descending."""
    cols = [valid_date(SOURCE_DATE).desc_nulls_last(), F.col(FILENAME).desc()]
    if ROW_IN_FILE in df.columns:
        cols.append(F.col(ROW_IN_FILE).desc())
    return cols


def earliest_first(df: DataFrame) -> list[Column]:
    """Delivery order: valid date ascending (undated last), then filename and position."""
    cols = [valid_date(SOURCE_DATE).asc_nulls_last(), F.col(FILENAME).asc()]
    if ROW_IN_FILE in df.columns:
        cols.append(F.col(ROW_IN_FILE).asc())
    return cols


def keep_latest(df: DataFrame, key: str, null_keys: str = "collapse") -> DataFrame:
    """One whole row per key: the latest delivery (latest valid date, then filename, then position).

    ``null_keys="collapse"`` treats all NULL-key rows as one group and keeps one
    of them, as the removal step always has; ``"keep"`` passes every NULL-key
    row through untouched. The top-1-per-key window is planned as a group
    limit that also runs before the shuffle, so a hot key leaves each map task
    as a single row.
    """
    if null_keys not in ("collapse", "keep"):
        raise ValueError("null_keys must be 'collapse' or 'keep'")
    k = F.col(f"`{key}`")
    source = df if null_keys == "collapse" else df.filter(k.isNotNull())
    w = Window.partitionBy(k).orderBy(*latest_first(df))
    kept = source.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)
    if null_keys == "keep":
        kept = kept.unionByName(df.filter(k.isNull()))
    return kept


def removal_summary(df: DataFrame, key: str, profile: DataFrame | None = None) -> DataFrame:
    """``total_rows, kept_rows, removed_rows`` of ``keep_latest`` with NULL keys collapsed.

    Kept rows are the number of key groups, so no rows are ranked to count them.
    """
    profile = profile if profile is not None else key_profile(df, key)
    s = profile.agg(
        F.coalesce(F.sum(APPEARANCES), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("kept_rows"),
    )
    return s.select("total_rows", "kept_rows", (F.col("total_rows") - F.col("kept_rows")).alias("removed_rows"))


def removal_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """``total_rows, kept_rows, removed_rows`` from the ledgers before and after removal."""
    b = before.agg(F.count(F.lit(1)).alias("total_rows"))
    a = after.agg(F.count(F.lit(1)).alias("kept_rows"))
    return b.crossJoin(F.broadcast(a)).select(
        "total_rows", "kept_rows", (F.col("total_rows") - F.col("kept_rows")).alias("removed_rows")
    )


def version_history(df: DataFrame, key: str) -> DataFrame:
    """Each delivered version of every non-NULL key, in delivery order, with its validity period.

    ``entry_id, version_no, filename, source_date, valid_from, valid_to``:
    ``valid_to`` is the next version's ``valid_from`` (NULL for the last one or
    when the next has no valid date).

    Rows are ranked inside (key, valid date, file) groups, which are bounded by
    the size of one delivered file, so a key holding a large share of all rows
    is spread over many tasks. Each group's offset within its key, and the date
    of the next group, come from a narrow table of group sizes.
    """
    k = F.col(f"`{key}`")
    has_pos = ROW_IN_FILE in df.columns
    cols = [k, F.col(FILENAME), F.col(SOURCE_DATE)] + ([F.col(ROW_IN_FILE)] if has_pos else [])
    rows = df.filter(k.isNotNull()).select(*cols).withColumn("valid_from", valid_date(SOURCE_DATE))
    group = [k, F.col("valid_from"), F.col(FILENAME)]
    sizes = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    in_key = Window.partitionBy(k).orderBy(F.col("valid_from").asc_nulls_last(), F.col(FILENAME).asc())
    offsets = sizes.select(
        k.alias("_k"),
        F.col("valid_from").alias("_from"),
        F.col(FILENAME).alias("_file"),
        (F.sum("_n").over(in_key.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.lead("valid_from").over(in_key).alias("_next_from"),
    )
    in_group = Window.partitionBy(*group).orderBy(F.col(ROW_IN_FILE).asc() if has_pos else F.lit(0))
    ranked = rows.select(
        *rows.columns,
        F.row_number().over(in_group).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("_size"),
    )
    same_group = (
        (ranked[key] == offsets["_k"])
        & ranked["valid_from"].eqNullSafe(offsets["_from"])
        & (ranked[FILENAME] == offsets["_file"])
    )
    joined = ranked.join(offsets, same_group, how="inner")
    last_in_group = F.col("_rn") == F.col("_size")
    valid_to = F.when(~last_in_group, F.col("valid_from")).otherwise(F.col("_next_from"))
    return joined.select(
        k,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn")).cast("bigint").alias("version_no"),
        FILENAME,
        SOURCE_DATE,
        "valid_from",
        valid_to.alias("valid_to"),
    )
