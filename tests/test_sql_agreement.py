"""Each table job agrees with its independently written DuckDB SQL on real tables.

Run on a regular scale of the tables and on the small odd copy, which carries
NULL keys, verbatim repeats and repeated keys inside one file.
"""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from ledgerqc.plans import sql, table_jobs as tj
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import data_root

JOBS = {
    "duplicate_summary": tj.summary_of_duplicates,
    "duplicate_keys": tj.keys_delivered_twice,
    "duplicated_rows": tj.rows_of_duplicated_keys,
    "appearances_distribution": tj.group_size_distribution,
    "top_duplicate_ids": tj.largest_key_groups,
    "duplicates_per_date": tj.duplicated_rows_per_date,
    "most_affected_date": tj.date_most_affected,
    "duplicate_timeline": tj.resend_timeline,
    "lag_distribution": tj.commonest_lags,
    "average_lag": tj.mean_lag,
    "changed_columns": tj.columns_changed_by_copies,
    "copy_change_details": tj.copy_review_list,
    "keep_latest": tj.latest_versions,
    "keep_latest_keep_null_keys": tj.latest_versions_keeping_null_keys,
    "removal_summary": tj.rows_kept_and_removed,
    "drop_exact_copies": tj.without_exact_copies,
    "entry_version_history": tj.version_history_table,
    "duplicates_per_file": tj.duplicates_by_file,
    "ingest_summary": tj.rows_loaded,
    "null_check": tj.mandatory_key_nulls,
    "row_counts_by_date": tj.rows_per_date,
    "low_volume_dates": tj.low_volume,
    "missing_delivery_dates": tj.days_without_deliveries,
    "undated_rows_quarantine": tj.quarantine_undated,
    "control_total_check": tj.announced_versus_delivered,
    "null_profile_by_date": tj.nulls_per_date,
    "date_health_profile": tj.health_per_date,
    "detect_duplicates_job": tj.detect_job,
    "duplicate_amount_impact": tj.money_counted_twice,
    "account_totals_after_dedupe": tj.account_totals_deduplicated,
    "duplicates_per_account": tj.duplicates_by_account,
    "duplicates_per_sender": tj.duplicates_by_sender,
    "posting_delay_distribution": tj.posting_delays,
    "orphan_account_refs": tj.unknown_account_refs,
    "entry_type_profile": tj.entry_types_per_date,
    "migration_key_overlap": tj.keys_across_schemas,
    "delivery_lag_by_sender": tj.sender_delivery_lag,
    "legacy_duplicate_summary": tj.legacy_summary,
    "unknown_branch_refs": tj.unknown_branches,
    "currency_code_profile": tj.currency_spellings,
    "late_file_report": tj.late_deliveries,
    "file_overlap": tj.files_sent_again,
    "repair_missing_keys": tj.missing_keys_repaired,
    "double_postings": tj.entries_posted_twice,
    "month_end_restatement": tj.months_restated,
    "export_change_feed": tj.changes_since_export,
    "quarantine_invalid_rows": tj.invalid_rows,
    "reversal_balance_check": tj.reversals_netted,
}


def _datasets() -> list[str]:
    return ["sf0.01", "odd"]


def _con(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_every_sql_has_a_job():
    assert set(sql.available()) <= set(JOBS)


@pytest.mark.parametrize("dataset", _datasets())
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, dataset):
    folder = os.path.join(data_root(), dataset)
    if not os.path.isdir(folder):
        pytest.skip(f"no {dataset} tables")
    if name not in sql.available():
        pytest.skip("no SQL for this job")
    want = duckdb_rows(_con(folder), sql.load(name))
    got = spark_rows(JOBS[name](spark, folder))
    assert_same(got, want, name)
