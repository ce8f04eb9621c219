"""The read-only duplicate report: twelve fields in one row.

All statistics but the copy comparison come from one narrow (key, date)
aggregate, which the planner computes once and reuses for every field; the copy
comparison is a second pass over the full-width rows. Arrays in the row are
bounded by the number of distinct group sizes, dates and columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerqc.functions.paths import SOURCE_DATE
from ledgerqc.operators import copies, duplicates
from ledgerqc.session import materialize

# Report fields, in the order the JSON file lists them.
REPORT_FIELDS = (
    "total_rows",
    "unique_ids",
    "duplicate_rows",
    "duplicate_rate_pct",
    "appearances_distribution",
    "top_duplicate_ids",
    "duplicates_per_date",
    "average_lag_days",
    "lag_distribution",
    "exact_copies",
    "copies_with_changes",
    "columns_that_changed",
)


def _sorted_list(df: DataFrame, sort_cols: list, out: list[tuple[str, object]], name: str) -> DataFrame:
    """Collects a small result into one array column, sorted by ``sort_cols``.

    ``out`` names the fields of each element. Sorting happens on the collected
    array, so the order does not depend on how the rows arrive.
    """
    packed = F.struct(
        *[c.alias(f"s{i}") for i, c in enumerate(sort_cols)],
        *[c.alias(f"o{i}") for i, (_, c) in enumerate(out)],
    )

    def element(x):
        return F.struct(*[x[f"o{i}"].alias(n) for i, (n, _) in enumerate(out)])

    return df.agg(F.array_sort(F.collect_list(packed)).alias("_a")).select(F.transform("_a", element).alias(name))


def duplicate_report(
    df: DataFrame,
    key: str,
    compare_payloads: bool = True,
    profile: DataFrame | None = None,
    totals: DataFrame | None = None,
    changes: DataFrame | None = None,
) -> DataFrame:
    """The one-row report over ``df`` keyed by ``key`` (already resolved).

    The key profile is materialized once (checkpointed) unless ``profile`` is
    given, so the report's branches share it instead of each re-reading the
    ledger; ``totals`` are the per-date totals (one row per date). ``compare_payloads=False`` skips the copy comparison
    and reports zero copies and no changed columns; ``changes`` supplies copy
    counts computed elsewhere (as incremental state does).
    """
    k = F.col(f"`{key}`")
    profile = profile if profile is not None else materialize(duplicates.key_profile(df, key))
    totals = totals if totals is not None else duplicates.date_totals(df, key)
    summary = duplicates.duplicate_summary(df, key, profile)

    dist = duplicates.appearances_distribution(df, key, profile)
    dist_arr = _sorted_list(
        dist,
        [F.col("appearances")],
        [("appearances", F.col("appearances")), ("number_of_ids", F.col("number_of_ids"))],
        "appearances_distribution",
    )
    top = duplicates.top_duplicate_ids(df, key, 10, profile)
    top_arr = _sorted_list(
        top,
        [-F.col("appearances"), k.isNull(), k],
        [(key, k), ("appearances", F.col("appearances"))],
        "top_duplicate_ids",
    )
    per_date = duplicates.duplicates_per_date(df, key, profile, totals)
    per_date_arr = _sorted_list(
        per_date,
        [-F.col("duplicate_rows"), F.col(SOURCE_DATE)],
        [(SOURCE_DATE, F.col(SOURCE_DATE)), ("duplicate_rows", F.col("duplicate_rows"))],
        "duplicates_per_date",
    )
    timeline = duplicates.duplicate_timeline(df, key, profile)
    avg = duplicates.average_lag(df, key, timeline)
    lags = duplicates.lag_distribution(df, key, 5, timeline)
    lag_arr = _sorted_list(
        lags,
        [-F.col("count_ids"), F.col("lag_days")],
        [("lag_days", F.col("lag_days").cast("string")), ("count_ids", F.col("count_ids"))],
        "_lags",
    ).select(F.map_from_entries("_lags").alias("lag_distribution"))

    if changes is not None:
        pass
    elif compare_payloads:
        changes = copies.copy_change_counts(df, key)
    else:
        changes = df.sparkSession.range(1).select(
            F.lit(0).cast("bigint").alias("exact_copies"),
            F.lit(0).cast("bigint").alias("copies_with_changes"),
            F.create_map().cast("map<string,bigint>").alias("columns_that_changed"),
        )
    row = summary
    for part in (dist_arr, top_arr, per_date_arr, avg, lag_arr, changes):
        # Every part is a global aggregate: exactly one row.
        row = row.crossJoin(F.broadcast(part))
    return row.select(*REPORT_FIELDS)
