"""Health checks on a loaded ledger: volumes, NULL keys, dates and control totals.

Checks return their findings as rows and never raise on bad data; a failed
check must not stop a run. Aggregates are computed in Spark; only per-date
results, bounded by the number of delivery dates, ever reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE, valid_date
from ledgerqc.operators.duplicates import ROWS, is_duplicated, key_counts

log = logging.getLogger(__name__)

# Key columns every ledger should have at least one of.
MANDATORY_COLUMNS = ("transaction_id", "entry_id")

# A date is low-volume when its row count is below this share of the median.
LOW_VOLUME_RATIO = 0.5


def ingest_summary(df: DataFrame) -> DataFrame:
    """``total_rows, date_folders``: rows and distinct ``source_date`` values ('' counts as one)."""
    per_date = df.groupBy(SOURCE_DATE).agg(F.count(F.lit(1)).alias(ROWS))
    return per_date.agg(
        F.coalesce(F.sum(ROWS), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("date_folders"),
    )


def null_check(df: DataFrame, columns: Sequence[str] = MANDATORY_COLUMNS) -> DataFrame:
    """``column_name, present, null_count`` per mandatory column; NULL count for absent ones.

    Only NULL counts: empty strings and zeros are values. One aggregate pass
    over the present columns. Warns when every mandatory column is absent.
    """
    present = [c for c in columns if c in df.columns]
    if not present:
        log.warning("none of the mandatory columns were found: %s", list(columns))
    counts = df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(f"n{i}") for i, c in enumerate(present)],
        F.count(F.lit(1)).alias("_rows"),
    )
    entries = []
    for c in columns:
        n = F.col(f"n{present.index(c)}") if c in present else F.lit(None).cast("bigint")
        entries.append(
            F.struct(F.lit(c).alias("column_name"), F.lit(c in present).alias("present"), n.alias("null_count"))
        )
    return counts.select(F.inline(F.array(*entries)))


def row_counts_by_date(df: DataFrame) -> DataFrame:
    """``source_date, row_count`` for every date that has rows, ascending by date as text."""
    return (
        df.groupBy(SOURCE_DATE)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .orderBy(SOURCE_DATE)
    )


def low_volume_dates(
    df: DataFrame, ratio: float = LOW_VOLUME_RATIO, counts: DataFrame | None = None
) -> DataFrame:
    """``source_date, row_count, median_row_count`` for dates strictly below ``ratio`` × median.

    The median is the exact one over per-date counts (mean of the two middle
    values when even). Dates without rows take no part. The one-row median is
    joined to the per-date counts, which is a broadcast of one row.
    """
    counts = counts if counts is not None else row_counts_by_date(df)
    median = counts.agg(F.median("row_count").cast("double").alias("median_row_count"))
    return (
        counts.crossJoin(F.broadcast(median))
        .filter(F.col("row_count") < F.lit(ratio) * F.col("median_row_count"))
        .select(SOURCE_DATE, "row_count", "median_row_count")
        .orderBy(SOURCE_DATE)
    )


def warn_low_volume(low: list, total_dates: int) -> None:
    """Logs the volume findings of a run: no rows at all, low dates, or healthy."""
    if total_dates == 0:
        log.warning("volume: the ledger is empty")
    for r in low:
        log.warning("volume: %s has %d rows, the median day %g", r[SOURCE_DATE], r["row_count"], r["median_row_count"])


def missing_delivery_dates(df: DataFrame) -> DataFrame:
    """``missing_date``: calendar days between the first and last valid date with no rows at all."""
    dates = df.select(valid_date(SOURCE_DATE).alias("d")).filter(F.col("d").isNotNull()).distinct()
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(F.col("lo").isNotNull())
    days = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_date"))
    return days.join(dates, days["missing_date"] == dates["d"], "left_anti").orderBy("missing_date")


def undated_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``source_date`` is no calendar date, with ``reason`` ``no_date`` or ``bad_date``."""
    return df.filter(valid_date(SOURCE_DATE).isNull()).withColumn(
        "reason", F.when(F.col(SOURCE_DATE) == "", F.lit("no_date")).otherwise(F.lit("bad_date"))
    )


def dated_rows(df: DataFrame) -> DataFrame:
    """Rows whose ``source_date`` is a real calendar date."""
    return df.filter(valid_date(SOURCE_DATE).isNotNull())


def null_profile_by_date(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``source_date, column_name, row_count, null_count`` for every payload column and date.

    One aggregate pass over all columns, then an unpivot of the per-date row.
    Empty strings, white space and empty lists are values, not NULLs.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in (FILENAME, SOURCE_DATE, ROW_IN_FILE)]
    wide = df.groupBy(SOURCE_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        *[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(f"n{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)]
    )
    return wide.select(SOURCE_DATE, "row_count", F.inline(entries)).select(
        SOURCE_DATE, "column_name", "row_count", "null_count"
    )


def date_health_profile(df: DataFrame, key: str, ratio: float = LOW_VOLUME_RATIO) -> DataFrame:
    """One line per date: ``row_count, distinct_keys, null_keys, duplicate_rows, low_volume``.

    Built on the (key, date) aggregate: a key has one row per date there, so
    distinct keys per date are a plain count.
    """
    counts = key_counts(df, key)
    k = F.col(f"`{key}`")
    per_date = counts.groupBy(SOURCE_DATE).agg(
        F.sum(ROWS).cast("bigint").alias("row_count"),
        F.count(k).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col(ROWS))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(is_duplicated(key), F.col(ROWS))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )
    median = per_date.agg(F.median("row_count").alias("_median"))
    return (
        per_date.crossJoin(F.broadcast(median))
        .withColumn("low_volume", F.col("row_count") < F.lit(ratio) * F.col("_median"))
        .drop("_median")
        .orderBy(SOURCE_DATE)
    )


def control_totals(manifest: DataFrame, delivered: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Announced versus delivered rows per file: ``file_path, declared_rows, actual_rows, status``.

    ``delivered`` holds one row per delivered row with its file in
    ``path_col``; it is aggregated per file before it meets the manifest, so
    the join is between two file-level tables. ``status`` is ``unlisted``,
    ``undeclared``, ``match`` or ``mismatch``.
    """
    actual = delivered.groupBy(F.col(path_col).alias("file_path")).agg(
        F.count(F.lit(1)).cast("bigint").alias("actual_rows")
    )
    listed = manifest.select(
        F.col(path_col).alias("file_path"), F.col("declared_rows").cast("bigint"), F.lit(True).alias("_listed")
    )
    both = listed.join(actual, on="file_path", how="full_outer")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == actual_rows, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select("file_path", "declared_rows", actual_rows.alias("actual_rows"), status.alias("status"))

