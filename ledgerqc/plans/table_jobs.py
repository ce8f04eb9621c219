"""Ready-made jobs over a folder of delivery tables, one function per question.

Each function takes a Spark session and the folder holding the tables
(``ledger_entries.parquet``, ``legacy_entries.parquet``, ``delivery_files.parquet``,
``accounts.parquet`` ...) and returns a DataFrame. The ledger comes from the
``ledger_entries`` table: its ``file_path`` column names the delivery file of
each row, so the table reads as the same ledger the tree loader gives.
Jobs that must write (a report, a quarantine, a history table) write under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerqc.operators import approx, checks, copies, dedupe, duplicates, graph, missing_keys, models, overlaps, postings, profiles, reversals, snapshots
from ledgerqc.operators.keys import DEFAULT_KEY, key_column_frame, resolve_unique_key
from ledgerqc.operators.rules import Known, Lookup, Rule, quarantine
from ledgerqc.plans.jobs import analysis_job, handle_duplicates
from ledgerqc.plans.report import REPORT_FIELDS, duplicate_report
from ledgerqc.session import broadcast_if_small, scratch_path, stage
from ledgerqc.sinks.parquet import export_parquet
from ledgerqc.sources.tables import ledger_entries, ledger_from_table, read_table
from ledgerqc.sources.tree import without_position

log = logging.getLogger(__name__)


def _ledger(spark: SparkSession, tables_dir: str, ordered: bool = False) -> tuple[DataFrame, str]:
    """The ledger and its key; ``ordered`` adds each row's position in its file."""
    ledger = ledger_entries(spark, tables_dir, with_position=ordered)
    return ledger, resolve_unique_key(ledger, DEFAULT_KEY)


def resolve_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key column the duplicate jobs use on this ledger (``key_column``)."""
    return key_column_frame(spark, ledger_entries(spark, tables_dir), DEFAULT_KEY)


def summary_of_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus copies as a count and a percentage of all delivered rows."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.duplicate_summary(ledger, key)


def keys_delivered_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key delivered more than once, with how often."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.duplicate_keys(ledger, key)


def rows_of_duplicated_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of a key delivered more than once, its first delivery included."""
    ledger, key = _ledger(spark, tables_dir)
    return without_position(duplicates.duplicated_rows(ledger, key))


def group_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many keys were delivered once, twice, three times and so on."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.appearances_distribution(ledger, key)


def largest_key_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten keys with the most delivered rows."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.top_duplicate_ids(ledger, key, 10)


def duplicated_rows_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of re-sent keys per delivery date, largest first."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.duplicates_per_date(ledger, key)


def date_most_affected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery date holding most rows of re-sent keys, or ``none``."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.most_affected_date(ledger, key)


def resend_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last valid delivery date of every re-sent key and the days between."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.duplicate_timeline(ledger, key)


def commonest_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five commonest re-send lags in days."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.lag_distribution(ledger, key, 5)


def mean_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days between first and last delivery of re-sent keys."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.average_lag(ledger, key)


def copy_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact versus changed re-sent copies, and the changed columns."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return copies.copy_change_counts(ledger, key)


def columns_changed_by_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload column, how many re-sent copies changed it."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return copies.changed_column_counts(ledger, key)


def copy_review_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every re-sent copy with its original's delivery and its differing columns."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return copies.copy_change_details(ledger, key)


def latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key (NULL keys collapsed): its latest delivery."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return without_position(dedupe.keep_latest(ledger, key, "collapse"))


def latest_versions_keeping_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of each key, with every NULL-key row passed through."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return without_position(dedupe.keep_latest(ledger, key, "keep"))


def rows_kept_and_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows duplicate removal keeps and removes."""
    ledger, key = _ledger(spark, tables_dir)
    return dedupe.removal_summary(ledger, key)


def without_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger without verbatim re-sends."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return without_position(copies.drop_exact_copies(ledger, key))


def version_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery history of every key, written as a table and read back."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    path = scratch_path(spark, "version_history")
    dedupe.version_history(ledger, key).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicates_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: its rows and the rows of re-sent keys in it."""
    ledger, key = _ledger(spark, tables_dir)
    return duplicates.duplicates_per_file(ledger, key)


def rows_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded and distinct delivery dates."""
    return checks.ingest_summary(ledger_entries(spark, tables_dir, with_position=False))


def mandatory_key_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in each mandatory key column, absent columns reported."""
    return checks.null_check(ledger_entries(spark, tables_dir, with_position=False))


def rows_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows per delivery date, in date order."""
    return checks.row_counts_by_date(ledger_entries(spark, tables_dir, with_position=False))


def low_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery dates below half the median daily row count; an empty ledger is its own warning."""
    ledger = ledger_entries(spark, tables_dir, with_position=False)
    if not ledger.take(1):
        log.warning("no rows available for row-count checks")
    return checks.low_volume_dates(ledger)


def days_without_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days inside the delivered range with no rows."""
    return checks.missing_delivery_dates(ledger_entries(spark, tables_dir, with_position=False))


def quarantine_undated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows without a valid delivery date, written to their own table and read back."""
    ledger = ledger_entries(spark, tables_dir, with_position=False)
    path = scratch_path(spark, "quarantine")
    checks.undated_rows(ledger).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def announced_versus_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared row counts of each file against the rows delivered in it."""
    manifest = read_table(spark, tables_dir, "delivery_files")
    rows = read_table(spark, tables_dir, "ledger_entries").select("file_path").unionByName(
        read_table(spark, tables_dir, "legacy_entries").select("file_path")
    )
    return checks.control_totals(manifest, rows)


def nulls_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values of every payload column per delivery date."""
    return checks.null_profile_by_date(ledger_entries(spark, tables_dir, with_position=False))


def health_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, keys, missing keys, duplicated rows and the low-volume flag per date."""
    ledger, key = _ledger(spark, tables_dir)
    return checks.date_health_profile(ledger, key)


DETECTION_SCHEMA = (
    "total_rows bigint, unique_ids bigint, duplicate_rows bigint, duplicate_rate_pct double, most_affected_date string"
)


def detect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate detection in the run: logs rows of re-sent keys per date, publishes the
    working rows unchanged as ``ledger_working`` and returns the headline figures."""
    ledger, key = _ledger(spark, tables_dir)
    _, findings = handle_duplicates(ledger, key, remove=False)
    fields = ("total_rows", "unique_ids", "duplicate_rows", "duplicate_rate_pct", "most_affected_date")
    return spark.createDataFrame([tuple(findings[f] for f in fields)], DETECTION_SCHEMA)


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve-field duplicate report; also written as ``duplicate_analysis.json``."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return analysis_job(ledger, scratch_path(spark, "report"), key).select(*REPORT_FIELDS)


def export_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined Parquet export of the ledger, read back."""
    ledger = ledger_entries(spark, tables_dir, with_position=False)
    path = scratch_path(spark, "export")
    export_parquet(ledger, path, input_root=tables_dir)
    return spark.read.parquet(path)


def money_counted_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date, rows and money that removal of re-sent rows would drop."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return profiles.duplicate_amount_impact(ledger, key)


def account_totals_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debit and credit totals per account over the latest version of each entry."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return profiles.account_totals(dedupe.keep_latest(ledger, key, "keep"))


def duplicates_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and re-sent rows and keys per account."""
    ledger, key = _ledger(spark, tables_dir)
    return profiles.duplicates_per_account(ledger, key)


def duplicates_by_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, re-sent rows and later copies per sending system of the manifest."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return profiles.duplicates_per_sender(ledger, key, read_table(spark, tables_dir, "delivery_files"))


def posting_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between booking and delivery, as a distribution."""
    return profiles.posting_delay_distribution(ledger_entries(spark, tables_dir, with_position=False))


def unknown_account_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account references the account master does not know."""
    return profiles.orphan_account_refs(
        read_table(spark, tables_dir, "ledger_entries"), read_table(spark, tables_dir, "accounts")
    )


def entry_types_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry types per date after folding case and white space."""
    return profiles.entry_type_profile(ledger_entries(spark, tables_dir, with_position=False))


def keys_across_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries delivered under the old key and again under the new one."""
    return profiles.migration_key_overlap(
        read_table(spark, tables_dir, "legacy_entries"), read_table(spark, tables_dir, "ledger_entries")
    )


def sender_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days after the folder date each sender's files arrive."""
    return profiles.delivery_lag_by_sender(read_table(spark, tables_dir, "delivery_files"))


def legacy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate summary of old-schema deliveries, keyed by transaction_id."""
    legacy = ledger_from_table(spark, f"{tables_dir.rstrip('/')}/legacy_entries.parquet")
    return profiles.legacy_duplicate_summary(legacy, resolve_unique_key(legacy, DEFAULT_KEY))


def estimated_duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys and surplus rows estimated in one cheap pass."""
    ledger, key = _ledger(spark, tables_dir)
    return approx.approx_duplicate_summary(ledger, key)


def estimated_keys_per_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per delivery date."""
    ledger, key = _ledger(spark, tables_dir)
    return approx.approx_distinct_keys_per_date(ledger, key)


def estimated_top_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most repeated keys from a bounded-memory one-pass summary."""
    ledger, key = _ledger(spark, tables_dir)
    return approx.approx_top_duplicate_ids(ledger, key)


def estimated_low_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Low-volume dates judged against an approximate median."""
    return approx.approx_low_volume_dates(ledger_entries(spark, tables_dir, with_position=False))


def estimated_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the re-send lag."""
    ledger, key = _ledger(spark, tables_dir)
    return approx.approx_lag_quantiles(ledger, key)


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 1% sample of the rows of re-sent keys."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    return without_position(approx.sample_duplicated_rows(ledger, key, 0.01, 42))


def reversal_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reversing entry with the original entry its chain of reversals leads to."""
    return graph.reversal_chain_roots(read_table(spark, tables_dir, "ledger_entries"))


def account_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped into clusters connected by entries between them."""
    return graph.connected_components(read_table(spark, tables_dir, "ledger_entries"))


def verdict_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted audit verdict per delivered row; test accuracy is logged and written as JSON."""
    import json

    from ledgerqc.sinks.report import write_json

    ledger, key = _ledger(spark, tables_dir, ordered=True)
    out, metrics = models.audit_verdict_model(ledger, read_table(spark, tables_dir, "entry_audits"), key)
    write_json(json.dumps(metrics, indent=2), scratch_path(spark, "verdict_model"), "metrics.json")
    return out


def amount_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each delivered amount is for its account and entry type."""
    return models.amount_anomaly_scores(ledger_entries(spark, tables_dir, with_position=False), read_table(spark, tables_dir, "accounts"))


def sender_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected rows per sender and delivery date, and dates below half of it."""
    return models.volume_forecast(ledger_entries(spark, tables_dir, with_position=False), read_table(spark, tables_dir, "delivery_files"))


def unified_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate report over old- and new-schema deliveries read as one ledger."""
    current = ledger_entries(spark, tables_dir)
    legacy = ledger_from_table(spark, f"{tables_dir.rstrip('/')}/legacy_entries.parquet")
    both = profiles.unify_ledgers(current, legacy)
    return duplicate_report(both, resolve_unique_key(both, DEFAULT_KEY))


def unknown_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branch codes in delivered rows that the branch master does not know, after folding."""
    return profiles.unknown_branch_refs(
        ledger_entries(spark, tables_dir, with_position=False), read_table(spark, tables_dir, "branches")
    )


def currency_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency codes per date folded to one spelling, with how many raw spellings each had."""
    return profiles.code_spelling_profile(ledger_entries(spark, tables_dir, with_position=False), "currency")


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that arrived two or more days after their folder date, with their re-sent rows."""
    ledger, key = _ledger(spark, tables_dir)
    return profiles.late_files(ledger, key, read_table(spark, tables_dir, "delivery_files"))


def entries_posted_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries with different keys that look like one posting made twice."""
    ledger, _ = _ledger(spark, tables_dir, ordered=True)
    return postings.double_postings(ledger)


def months_restated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly account totals that changed after the month had ended."""
    ledger, _ = _ledger(spark, tables_dir, ordered=True)
    return snapshots.restated_months(ledger, read_table(spark, tables_dir, "delivery_files"))


#: The earlier of the two exports that the change feed compares.
EARLIER_EXPORT = "2024-03-15 00:00:00"


def changes_since_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted and updated entries since the earlier export, written as a table and read back."""
    ledger, key = _ledger(spark, tables_dir, ordered=True)
    path = scratch_path(spark, "changes")
    snapshots.export_changes(ledger, read_table(spark, tables_dir, "delivery_files"), EARLIER_EXPORT, key).write.parquet(path)
    return spark.read.parquet(path)


ENTRY_RULES = (
    Rule("key_present", "entry_id IS NULL"),
    Rule("amount_positive", "amount <= 0"),
    Known("currency_known", "currency", "accounts", "currency"),
    Known("branch_known", "branch_code", "branches", "branch_code"),
    Rule("account_open", "first_closed_on < date(posted_at)", Lookup("accounts", "account_id", "min(closed_on) AS first_closed_on")),
    Known("reversal_known", "reversal_of", "ledger_entries", "entry_id"),
)


def invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rows that break a rule, with the rules' names; passing rows go to a table beside them."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("ledger_entries", "accounts", "branches")}
    _, failing, _ = quarantine(tables["ledger_entries"], ENTRY_RULES, tables, scratch_path(spark, "checked_rows"))
    return failing


def reversals_netted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the reversals of each entry bring it to zero."""
    ledger, _ = _ledger(spark, tables_dir, ordered=True)
    return reversals.reversal_balances(ledger, read_table(spark, tables_dir, "reversal_entries"))


def files_sent_again(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of delivery files that have entries in common, over both schemas."""
    current, legacy = (read_table(spark, tables_dir, name) for name in ("ledger_entries", "legacy_entries"))
    keys = current.select(F.col("entry_id").alias("key"), F.col("file_path").alias("filename")).unionByName(
        legacy.select(F.col("transaction_id").alias("key"), F.col("file_path").alias("filename"))
    )
    return overlaps.file_overlaps(keys)


def missing_keys_repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row without a key and the key found for it; both tables are written with these keys filled in."""
    current, legacy = (read_table(spark, tables_dir, name) for name in ("ledger_entries", "legacy_entries"))
    columns = ("key", "filename", *missing_keys.SAME_ENTRY)
    entries = current.select("entry_id", "file_path", "account_id", "posted_at").toDF(*columns).unionByName(
        legacy.select("transaction_id", "file_path", "acct_no", "booking_ts").toDF(*columns)
    )
    repairs = stage(missing_keys.key_repairs(entries, "key"), "key-repairs")
    path = scratch_path(spark, "repaired")
    missing_keys.with_repaired_keys(current, repairs, "entry_id").write.parquet(f"{path}/ledger_entries.parquet")
    missing_keys.with_repaired_keys(legacy, repairs, "transaction_id", ("acct_no", "booking_ts")).write.parquet(
        f"{path}/legacy_entries.parquet"
    )
    log.info("rows with repaired keys are in %s", path)
    return entries.filter("key IS NULL").join(broadcast_if_small(repairs), list(missing_keys.SAME_ENTRY), "left").select(
        "filename", *missing_keys.SAME_ENTRY, F.coalesce("candidate_keys", F.lit(0)).cast("bigint").alias("candidate_keys"),
        "repaired_key", F.coalesce("keyless_rows", F.lit(1)).cast("bigint").alias("keyless_rows"),
    )
