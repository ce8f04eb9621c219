"""Duplicate (re-sent key) statistics over a ledger.

The statistics come from two narrow aggregates instead of the rows:

* the key profile, one row per key group: rows, earliest and latest valid
  date, and the date of the key's only row when it has one;
* the date totals, one row per delivery date: rows and NULL-key rows.

Every non-NULL key is either seen once or duplicated, so the rows of
duplicated keys on a date are its rows minus its NULL-key rows minus the
single-row keys delivered on it. That needs one shuffle of the per-key
aggregate and a tiny per-date one. Partial aggregation before the shuffle
collapses a hot key, including the NULL group, to one row per map task.

Three readings of NULL keys are kept apart on purpose:

* surplus counts (``duplicate_summary``) treat every NULL-key row as a surplus row;
* group-size views (``appearances_distribution``, ``top_duplicate_ids``) treat
  all NULL-key rows as one group;
* duplicated-key views (``duplicate_keys`` and everything built on it) never
  include NULL keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE, valid_date
from ledgerqc.session import materialize

ROWS = "rows"
APPEARANCES = "appearances"


def _k(key: str) -> Column:
    return F.col(f"`{key}`")


def key_counts(df: DataFrame, key: str, by: Sequence[str] = (SOURCE_DATE,)) -> DataFrame:
    """Rows per (key, *by) with the key's total appearances: ``key, *by, rows, appearances``.

    One shuffle of a narrow aggregate on (key, *by) and one on key; a hot key
    has at most one row per ``by`` value here.
    """
    counts = df.groupBy(_k(key), *[F.col(f"`{b}`") for b in by]).agg(F.count(F.lit(1)).alias(ROWS))
    per_key = Window.partitionBy(_k(key))
    return counts.withColumn(APPEARANCES, F.sum(ROWS).over(per_key))


def date_code(date_text: str | Column = SOURCE_DATE) -> Column:
    """``dddd-dd-dd`` text as the integer ``ddddmmdd`` (impossible dates too); ``''`` as -1.

    A fixed-width stand-in for the date text, so per-key aggregates stay hash
    aggregates; ``date_text`` turns it back.
    """
    c = F.col(date_text) if isinstance(date_text, str) else date_text
    return F.when(c == "", F.lit(-1)).otherwise(F.regexp_replace(c, "-", "").cast("int"))


def date_text(code: str | Column) -> Column:
    """The date text of a ``date_code``."""
    c = F.col(code) if isinstance(code, str) else code
    digits = F.lpad(c.cast("string"), 8, "0")
    return F.when(c == -1, F.lit("")).otherwise(
        F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2))
    )


def is_duplicated(key: str) -> Column:
    """True on rows of a key (never NULL) that occurs two or more times."""
    return _k(key).isNotNull() & (F.col(APPEARANCES) >= 2)


ONLY_DATE = "only_date"


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """One row per key group (NULL keys form one group).

    ``key, appearances, first_seen, last_seen, only_date``: ``first_seen`` and
    ``last_seen`` are the earliest and latest valid delivery dates (NULL when
    there is none); ``only_date`` is the ``date_code`` of the key's row when it
    has exactly one. A single hash aggregate over the key and the path.
    """
    d = valid_date(SOURCE_DATE)
    return df.groupBy(_k(key)).agg(
        F.count(F.lit(1)).alias(APPEARANCES),
        F.min(d).alias("first_seen"),
        F.max(d).alias("last_seen"),
        F.min(date_code(SOURCE_DATE)).alias(ONLY_DATE),
    )


def merge_key_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """One key profile from the united profiles of separate deliveries."""
    return profiles.groupBy(_k(key)).agg(
        F.sum(APPEARANCES).alias(APPEARANCES),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min(ONLY_DATE).alias(ONLY_DATE),
    )


def date_totals(df: DataFrame, key: str) -> DataFrame:
    """``source_date, rows, null_rows`` for every delivery date (one row per date)."""
    return df.groupBy(SOURCE_DATE).agg(
        F.count(F.lit(1)).alias(ROWS), F.count_if(_k(key).isNull()).alias("null_rows")
    )


def merge_date_totals(totals: DataFrame, key: str) -> DataFrame:
    """One table of date totals from the united totals of separate deliveries."""
    return totals.groupBy(SOURCE_DATE).agg(F.sum(ROWS).alias(ROWS), F.sum("null_rows").alias("null_rows"))


def duplicate_summary(df: DataFrame, key: str, profile: DataFrame | None = None) -> DataFrame:
    """``total_rows, unique_ids, duplicate_rows, duplicate_rate_pct`` (rate unrounded; 0 when empty).

    ``duplicate_rows`` is total rows minus distinct non-NULL keys, so every
    NULL-key row is a surplus row and a key seen three times adds two.
    """
    profile = profile if profile is not None else key_profile(df, key)
    s = profile.agg(
        F.coalesce(F.sum(APPEARANCES), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(_k(key)).cast("bigint").alias("unique_ids"),
    )
    dup = F.col("total_rows") - F.col("unique_ids")
    return s.select(
        "total_rows",
        "unique_ids",
        dup.alias("duplicate_rows"),
        F.coalesce(F.try_divide(dup * F.lit(100.0), F.col("total_rows")), F.lit(0.0)).alias(
            "duplicate_rate_pct"
        ),
    )


def duplicate_keys(df: DataFrame, key: str, profile: DataFrame | None = None) -> DataFrame:
    """Every non-NULL key seen in two or more rows: ``key, appearances``."""
    profile = profile if profile is not None else key_profile(df, key)
    return profile.filter(is_duplicated(key)).select(_k(key), F.col(APPEARANCES).cast("bigint"))


def duplicated_rows(df: DataFrame, key: str, keys: DataFrame | None = None) -> DataFrame:
    """All rows of duplicated keys, the first delivery included; NULL keys never match.

    A semi join against the duplicated keys. These are written first: between
    two plain shuffles the planner can split the rows of a very frequent key,
    which it can't while one side is still an aggregate.
    """
    keys = materialize((keys if keys is not None else duplicate_keys(df, key)).select(_k(key)))
    return df.join(keys, on=key, how="left_semi")


def appearances_distribution(df: DataFrame, key: str, profile: DataFrame | None = None) -> DataFrame:
    """``appearances, number_of_ids``: how many key groups have each size, ascending."""
    profile = profile if profile is not None else key_profile(df, key)
    return (
        profile.groupBy(F.col(APPEARANCES).cast("bigint").alias(APPEARANCES))
        .agg(F.count(F.lit(1)).alias("number_of_ids"))
        .orderBy(APPEARANCES)
    )


def top_duplicate_ids(df: DataFrame, key: str, n: int = 10, profile: DataFrame | None = None) -> DataFrame:
    """The ``n`` largest key groups (singletons and the NULL group included): ``key, appearances``.

    Ties go to the smaller key, NULL last. Runs as a top-k, not a global sort.
    """
    profile = profile if profile is not None else key_profile(df, key)
    return (
        profile.select(_k(key), F.col(APPEARANCES).cast("bigint"))
        .orderBy(F.col(APPEARANCES).desc(), _k(key).asc_nulls_last())
        .limit(n)
    )


def duplicates_per(df: DataFrame, key: str, by: str, counts: DataFrame | None = None) -> DataFrame:
    """Per value of ``by``: ``row_count`` and ``duplicate_rows`` (rows of duplicated keys)."""
    counts = counts if counts is not None else key_counts(df, key, (by,))
    return counts.groupBy(F.col(f"`{by}`")).agg(
        F.sum(ROWS).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(is_duplicated(key), F.col(ROWS))), F.lit(0)).cast("bigint").alias(
            "duplicate_rows"
        ),
    )


def duplicates_per_date(
    df: DataFrame, key: str, profile: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """Per delivery date holding rows of duplicated keys: ``source_date, duplicate_rows``.

    First deliveries count; dates without such rows are left out. Largest
    first, ties by date. Computed as each date's rows minus its NULL-key rows
    minus its single-row keys, from the key profile and the date totals.
    """
    profile = profile if profile is not None else key_profile(df, key)
    totals = totals if totals is not None else date_totals(df, key)
    singles = (
        profile.filter(_k(key).isNotNull() & (F.col(APPEARANCES) == 1))
        .groupBy(date_text(ONLY_DATE).alias(SOURCE_DATE))
        .agg(F.count(F.lit(1)).alias("_singles"))
    )
    dup = F.col(ROWS) - F.col("null_rows") - F.coalesce(F.col("_singles"), F.lit(0))
    return (
        totals.join(singles, on=SOURCE_DATE, how="left")
        .select(SOURCE_DATE, dup.cast("bigint").alias("duplicate_rows"))
        .filter(F.col("duplicate_rows") > 0)
        .orderBy(F.col("duplicate_rows").desc(), F.col(SOURCE_DATE).asc())
    )


def duplicates_per_file(df: DataFrame, key: str) -> DataFrame:
    """Per delivered file: ``filename, source_date, row_count, duplicate_rows``.

    As for dates: a file's rows of duplicated keys are its rows minus its
    NULL-key rows minus the single-row keys delivered in it, from one per-key
    aggregate (keeping each single-row key's file) and per-file totals.
    """
    k = _k(key)
    singles = (
        df.filter(k.isNotNull())
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias(APPEARANCES), F.min(FILENAME).alias("_file"))
        .filter(F.col(APPEARANCES) == 1)
        .groupBy(F.col("_file").alias(FILENAME))
        .agg(F.count(F.lit(1)).alias("_singles"))
    )
    totals = df.groupBy(FILENAME, SOURCE_DATE).agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(k.isNull()).alias("_nulls")
    )
    dup = F.col("row_count") - F.col("_nulls") - F.coalesce(F.col("_singles"), F.lit(0))
    return totals.join(singles, on=FILENAME, how="left").select(
        FILENAME, SOURCE_DATE, F.col("row_count").cast("bigint"), dup.cast("bigint").alias("duplicate_rows")
    )


def most_affected_date(df: DataFrame, key: str, per_date: DataFrame | None = None) -> DataFrame:
    """One row ``source_date``: the date with most duplicated rows (ties: smallest), or ``none``."""
    per_date = per_date if per_date is not None else duplicates_per_date(df, key)
    pick = F.min_by(F.col(SOURCE_DATE), F.struct(-F.col("duplicate_rows"), F.col(SOURCE_DATE)))
    return per_date.agg(F.coalesce(pick, F.lit("none")).alias(SOURCE_DATE))


def duplicate_timeline(df: DataFrame, key: str, profile: DataFrame | None = None) -> DataFrame:
    """Per duplicated key: ``key, first_seen, last_seen, lag_days`` over valid dates only."""
    profile = profile if profile is not None else key_profile(df, key)
    return profile.filter(is_duplicated(key)).select(
        _k(key),
        "first_seen",
        "last_seen",
        F.datediff("last_seen", "first_seen").cast("bigint").alias("lag_days"),
    )


def lag_distribution(df: DataFrame, key: str, n: int = 5, timeline: DataFrame | None = None) -> DataFrame:
    """The ``n`` commonest lags: ``lag_days, count_ids``; ties to the smaller lag; NULL lags left out."""
    timeline = timeline if timeline is not None else duplicate_timeline(df, key)
    return (
        timeline.filter(F.col("lag_days").isNotNull())
        .groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("count_ids"))
        .orderBy(F.col("count_ids").desc(), F.col("lag_days").asc())
        .limit(n)
    )


def average_lag(df: DataFrame, key: str, timeline: DataFrame | None = None) -> DataFrame:
    """``average_lag_days``: mean lag over duplicated keys with a lag, each key once; 0 if none."""
    timeline = timeline if timeline is not None else duplicate_timeline(df, key)
    return timeline.agg(F.coalesce(F.avg("lag_days"), F.lit(0.0)).alias("average_lag_days"))


def delivery_rank(df: DataFrame) -> Column:
    """Orderable struct of a row's place in delivery order (smaller is earlier)."""
    d = valid_date(SOURCE_DATE)
    fields = [d.isNull().alias("undated"), d.alias("date"), F.col(FILENAME).alias(FILENAME)]
    if ROW_IN_FILE in df.columns:
        fields.append(F.col(ROW_IN_FILE).alias(ROW_IN_FILE))
    return F.struct(*fields)
