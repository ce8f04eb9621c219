"""Business profiles of a ledger: money counted twice, account totals, delays, references.

Every profile aggregates before it joins: joins meet per-key, per-file or
per-account aggregates, never raw rows, and partial aggregation absorbs the
hot internal accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, SOURCE_DATE, date_text_from_path, valid_date
from ledgerqc.functions.text import fold_text
from ledgerqc.operators.dedupe import keep_latest
from ledgerqc.operators.duplicates import (
    APPEARANCES,
    ROWS,
    delivery_rank,
    duplicate_summary,
    is_duplicated,
    key_counts,
    key_profile,
)

MONEY = "decimal(28,2)"


def _money_by_date(df: DataFrame, amount: str) -> DataFrame:
    return df.groupBy(SOURCE_DATE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(amount).alias("nn"),
        F.sum(amount).cast(MONEY).alias("s"),
    )


def duplicate_amount_impact(df: DataFrame, key: str, amount: str = "amount") -> DataFrame:
    """Per date with removed rows: ``removed_rows`` and ``removed_amount`` (exact decimal sum).

    Removed rows are those ``keep_latest`` (NULL keys collapsed) drops. They
    are counted as all rows minus kept rows per date, so only the top-1 per
    key is ranked and no group is ever gathered whole.
    """
    every = _money_by_date(df, amount)
    kept = _money_by_date(keep_latest(df, key, "collapse"), amount).select(
        SOURCE_DATE, F.col("n").alias("kn"), F.col("nn").alias("knn"), F.col("s").alias("ks")
    )
    both = every.join(kept, on=SOURCE_DATE, how="left")
    kn = F.coalesce(F.col("kn"), F.lit(0))
    knn = F.coalesce(F.col("knn"), F.lit(0))
    removed_amount = F.when(
        F.col("nn") - knn > 0, (F.col("s") - F.coalesce(F.col("ks"), F.lit(0))).cast(MONEY)
    )
    return (
        both.select(
            SOURCE_DATE,
            (F.col("n") - kn).cast("bigint").alias("removed_rows"),
            removed_amount.alias("removed_amount"),
        )
        .filter(F.col("removed_rows") > 0)
        .orderBy(SOURCE_DATE)
    )


def account_totals(
    df: DataFrame, account: str = "account_id", direction: str = "direction", amount: str = "amount"
) -> DataFrame:
    """Per account: ``entries``, ``debit_total`` (direction D) and ``credit_total`` (C); empty sums 0.00."""
    zero = F.lit(0).cast(MONEY)

    def total(code: str):
        return F.coalesce(F.sum(F.when(F.col(direction) == code, F.col(amount))).cast(MONEY), zero)

    return df.groupBy(account).agg(
        F.count(F.lit(1)).cast("bigint").alias("entries"),
        total("D").alias("debit_total"),
        total("C").alias("credit_total"),
    )


def duplicates_per_account(df: DataFrame, key: str, account: str = "account_id") -> DataFrame:
    """Per account: ``row_count``, ``duplicate_rows`` and ``duplicated_keys`` (distinct re-sent keys)."""
    counts = key_counts(df, key, (account,))
    dup = is_duplicated(key)
    return counts.groupBy(account).agg(
        F.sum(ROWS).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(dup, F.col(ROWS))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(dup).cast("bigint").alias("duplicated_keys"),
    )


def duplicates_per_sender(df: DataFrame, key: str, manifest: DataFrame) -> DataFrame:
    """Per sender of the delivery manifest: ``row_count, duplicate_rows, later_copies``.

    Rows aggregate per (key, file) first, with the key's totals and its first
    delivery; files then meet the manifest as two file-level tables. Files
    missing from the manifest form the NULL sender.
    """
    k = F.col(f"`{key}`")
    per_key_file = df.groupBy(k, F.col(FILENAME)).agg(
        F.count(F.lit(1)).alias(ROWS), F.min(delivery_rank(df)).alias("_first_here")
    )
    per_file = (
        per_key_file.withColumn(APPEARANCES, F.sum(ROWS).over(_by(key)))
        .withColumn("_first", F.min("_first_here").over(_by(key)))
        .groupBy(FILENAME)
        .agg(
            F.sum(ROWS).alias("row_count"),
            F.coalesce(F.sum(F.when(is_duplicated(key), F.col(ROWS))), F.lit(0)).alias("duplicate_rows"),
            F.count_if(is_duplicated(key) & (F.col(f"_first.{FILENAME}") == F.col(FILENAME))).alias("firsts"),
        )
    )
    senders = manifest.select(F.col("file_path").alias(FILENAME), "sender")
    joined = per_file.join(senders, on=FILENAME, how="left")
    return joined.groupBy("sender").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        (F.sum("duplicate_rows") - F.sum("firsts")).cast("bigint").alias("later_copies"),
    )


def _by(key: str) -> Window:
    return Window.partitionBy(F.col(f"`{key}`"))


def posting_delay_distribution(df: DataFrame, posted: str = "posted_at") -> DataFrame:
    """``delay_days, row_count``: days from booking date to valid delivery date, per delay."""
    d = valid_date(SOURCE_DATE)
    delay = F.datediff(d, F.to_date(F.col(posted))).cast("bigint")
    return (
        df.filter(d.isNotNull() & F.col(posted).isNotNull())
        .groupBy(delay.alias("delay_days"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .orderBy("delay_days")
    )


def orphan_account_refs(
    df: DataFrame, accounts: DataFrame, columns: tuple[str, ...] = ("account_id", "counterparty_id")
) -> DataFrame:
    """``column_name, account_ref, row_count`` for references the account master lacks.

    References are counted per (column, value) first, so the anti join sees
    distinct values only.
    """
    refs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("account_ref")) for c in columns]))
    ).filter(F.col("account_ref").isNotNull())
    counted = refs.groupBy("column_name", "account_ref").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    known = accounts.select(F.col("account_id").alias("account_ref")).distinct()
    return counted.join(known, on="account_ref", how="left_anti").select("column_name", "account_ref", "row_count")


def entry_type_profile(df: DataFrame, column: str = "entry_type") -> DataFrame:
    """Per date and folded entry type: ``row_count`` and ``spellings`` (distinct raw values)."""
    raw = df.groupBy(SOURCE_DATE, F.col(column).alias("_raw")).agg(F.count(F.lit(1)).alias(ROWS))
    return (
        raw.groupBy(SOURCE_DATE, fold_text("_raw").alias(column))
        .agg(F.sum(ROWS).cast("bigint").alias("row_count"), F.count("_raw").cast("bigint").alias("spellings"))
        .orderBy(SOURCE_DATE, column)
    )


def _first_dates(table: DataFrame, key: str, path_col: str) -> DataFrame:
    d = valid_date(date_text_from_path(path_col))
    return (
        table.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("entry_id"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.min(d).alias("first_date"))
    )


def migration_key_overlap(
    legacy: DataFrame, current: DataFrame, legacy_key: str = "transaction_id", key: str = "entry_id",
    path_col: str = "file_path",
) -> DataFrame:
    """Keys delivered under both schemas: row counts and first valid dates on each side."""
    old = _first_dates(legacy, legacy_key, path_col).select(
        "entry_id", F.col("rows").alias("legacy_rows"), F.col("first_date").alias("first_legacy_date")
    )
    new = _first_dates(current, key, path_col).select(
        "entry_id", F.col("rows").alias("current_rows"), F.col("first_date").alias("first_current_date")
    )
    return old.join(new, on="entry_id", how="inner").select(
        "entry_id", "legacy_rows", "current_rows", "first_legacy_date", "first_current_date"
    )


def delivery_lag_by_sender(manifest: DataFrame, path_col: str = "file_path") -> DataFrame:
    """``sender, delay_days, file_count``: days from folder date to arrival, for validly dated files."""
    d = valid_date(date_text_from_path(path_col))
    delay = F.datediff(F.to_date("delivered_at"), d).cast("bigint")
    return (
        manifest.filter(d.isNotNull())
        .groupBy("sender", delay.alias("delay_days"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("file_count"))
        .orderBy("sender", "delay_days")
    )


def legacy_duplicate_summary(df: DataFrame, key: str) -> DataFrame:
    """The duplicate summary of a ledger with its key named, plus ``duplicated_keys``."""
    profile = key_profile(df, key)
    summary = duplicate_summary(df, key, profile)
    dup_keys = profile.agg(F.count_if(is_duplicated(key)).cast("bigint").alias("duplicated_keys"))
    return summary.crossJoin(F.broadcast(dup_keys)).select(
        F.lit(key).alias("key_column"), "total_rows", "unique_ids", "duplicate_rows", "duplicate_rate_pct",
        "duplicated_keys",
    )




# Column names of the old delivery schema, mapped to the current schema's names.
LEGACY_TO_CURRENT = {
    "transaction_id": "entry_id",
    "acct_no": "account_id",
    "txn_type": "entry_type",
    "amount": "amount",
    "ccy": "currency",
    "booking_ts": "posted_at",
    "memo": "narrative",
}


def unify_ledgers(current: DataFrame, legacy: DataFrame, mapping: dict[str, str] = LEGACY_TO_CURRENT) -> DataFrame:
    """Old- and new-schema ledgers as one, keyed by the current key, over their common columns.

    Legacy columns are renamed by ``mapping``; only columns both ledgers then
    share are kept, followed by the delivery tags of each row.
    """
    renamed = legacy.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in legacy.columns])
    tags = [FILENAME, SOURCE_DATE] + [c for c in ("row_in_file",) if c in current.columns and c in renamed.columns]
    common = [c for c in current.columns if c in renamed.columns and c not in tags]
    cols = common + tags
    return current.select(*cols).unionByName(renamed.select(*[F.col(c).cast(current.schema[c].dataType) for c in cols]))


def unknown_branch_refs(df: DataFrame, branches: DataFrame, column: str = "branch_code") -> DataFrame:
    """``branch_code, raw_spellings, row_count``: folded branch codes the branch master lacks.

    Codes are compared after folding case and surrounding white space, so
    ``br001`` matches ``BR001``; rows are counted per raw value first.
    """
    raw = df.groupBy(F.col(column).alias("_raw")).agg(F.count(F.lit(1)).alias(ROWS)).filter(F.col("_raw").isNotNull())
    folded = raw.groupBy(F.upper(fold_text("_raw")).alias(column)).agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_spellings"), F.sum(ROWS).cast("bigint").alias("row_count")
    )
    known = branches.select(F.upper(fold_text(column)).alias(column)).distinct()
    return folded.join(known, on=column, how="left_anti")


def code_spelling_profile(df: DataFrame, column: str = "currency") -> DataFrame:
    """Per date and code folded to upper case without edge white space: rows and raw spellings.

    ``source_date, <column>, row_count, spellings, nonstandard_rows`` where
    nonstandard rows are those whose raw value is not already the folded form.
    """
    raw = df.groupBy(SOURCE_DATE, F.col(column).alias("_raw")).agg(F.count(F.lit(1)).alias(ROWS))
    norm = F.upper(fold_text("_raw"))
    return (
        raw.groupBy(SOURCE_DATE, norm.alias(column))
        .agg(
            F.sum(ROWS).cast("bigint").alias("row_count"),
            F.count("_raw").cast("bigint").alias("spellings"),
            F.coalesce(F.sum(F.when(F.col("_raw") != norm, F.col(ROWS))), F.lit(0)).cast("bigint").alias(
                "nonstandard_rows"
            ),
        )
        .orderBy(SOURCE_DATE, column)
    )


def late_files(df: DataFrame, key: str, manifest: DataFrame, min_days: int = 2) -> DataFrame:
    """Delivered files that arrived ``min_days`` or more after their folder date.

    ``filename, sender, folder_date, delivered_at, days_late, row_count,
    duplicate_rows``; rows are counted per (key, file) before the manifest is
    joined, so the join is between file-level tables.
    """
    per_file = key_counts(df, key, (FILENAME,)).groupBy(FILENAME).agg(
        F.sum(ROWS).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(is_duplicated(key), F.col(ROWS))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )
    files = manifest.select(F.col("file_path").alias(FILENAME), "sender", "delivered_at")
    folder_date = valid_date(date_text_from_path(FILENAME))
    days = F.datediff(F.to_date("delivered_at"), folder_date).cast("bigint")
    return (
        files.join(per_file, on=FILENAME, how="inner")
        .select(FILENAME, "sender", folder_date.alias("folder_date"), "delivered_at", days.alias("days_late"),
                "row_count", "duplicate_rows")
        .filter(F.col("days_late") >= min_days)
        .orderBy(F.col("days_late").desc(), FILENAME)
    )
