"""Models and statistical scores: held-out accuracy, and scores on built rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerqc.operators import models, profiles
from ledgerqc.plans import table_jobs as tj
from ledgerqc.sources.tables import ledger_entries, read_table
from tests.conftest import data_root


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_verdict_model_beats_majority_on_held_out_pairs(spark, dataset):
    folder = os.path.join(data_root(), dataset)
    ledger = ledger_entries(spark, folder)
    out, metrics = models.audit_verdict_model(ledger, read_table(spark, folder, "entry_audits"))
    assert metrics["test_pairs"] > 0
    assert metrics["accuracy"] >= metrics["majority_share"] + 0.10
    pairs = ledger.filter("entry_id is not null").select("entry_id", "filename").distinct().count()
    assert out.count() == pairs
    assert out.filter("confidence < 0 or confidence > 1").count() == 0


def test_test_labels_stay_out_of_training(spark):
    # Made-up audits of one pair: the latest verdict comes from audit 10 (divisible by 5).
    audits = spark.createDataFrame(
        [(3, 1, "f", dt.datetime(2024, 1, 1), "AU-1", "valid", None),
         (10, 1, "f", dt.datetime(2024, 1, 2), "AU-2", "duplicate", None),
         (11, 2, "g", dt.datetime(2024, 1, 1), "AU-1", "valid", None),
         (12, 2, "g", dt.datetime(2024, 1, 3), "AU-1", None, None)],
        "audit_id bigint, entry_id bigint, file_path string, audited_at timestamp, auditor string, verdict string, note string",
    )
    got = {(r["entry_id"]): (r["label"], r["is_test"], r["held_out"]) for r in models.audit_labels(audits).collect()}
    assert got == {1: ("duplicate", True, True), 2: ("valid", False, False)}


def test_anomaly_scores_flag_the_outlier(spark):
    # Made-up amounts: one account and type with steady amounts and one huge one.
    rows = [(i, 7, "fee", Decimal("10.00") + i % 3, "2024-01-01/a.parquet") for i in range(40)]
    rows.append((99, 7, " Fee ", Decimal("5000.00"), "2024-01-01/a.parquet"))
    df = spark.createDataFrame(rows, "entry_id bigint, account_id bigint, entry_type string, amount decimal(18,2), filename string")
    flagged = [r["entry_id"] for r in models.amount_anomaly_scores(df).filter("is_anomaly").collect()]
    assert flagged == [99]


def test_volume_forecast_uses_earlier_weeks(spark):
    rows = []
    for week in range(5):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=7 * week)
        n = 2 if week == 4 else 10
        rows += [(f"{day.isoformat()}/a.parquet", day.isoformat())] * n
    ledger = spark.createDataFrame(rows, "filename string, source_date string")
    manifest = spark.createDataFrame([(f, "core") for f in {r[0] for r in rows}], "file_path string, sender string")
    got = {r["delivery_date"].isoformat(): (r["expected_rows"], r["low_volume"])
           for r in models.volume_forecast(ledger, manifest).collect()}
    assert got["2024-01-01"] == (None, False)
    assert got["2024-01-29"] == (10.0, True)


def test_unified_ledger_keeps_both_schemas(spark):
    folder = os.path.join(data_root(), "sf0.01")
    current = ledger_entries(spark, folder)
    legacy_rows = read_table(spark, folder, "legacy_entries").count()
    report = tj.unified_report(spark, folder).first()
    assert report["total_rows"] == current.count() + legacy_rows
    from ledgerqc.sources.tables import ledger_from_table

    legacy = ledger_from_table(spark, os.path.join(folder, "legacy_entries.parquet"))
    both = profiles.unify_ledgers(current, legacy)
    assert "entry_id" in both.columns and "transaction_id" not in both.columns


def test_verdict_features_are_computed_once(spark):
    # Made-up deliveries and audits: every key comes twice, the second time as a copy.
    rows = [(k, 10.0 * k, "posted", "fee", "text", None, f"2024-01-0{d}/a.parquet", f"2024-01-0{d}", k) for k in range(20) for d in (1, 2)]
    ledger = spark.createDataFrame(
        rows, "entry_id bigint, amount double, status string, entry_type string, narrative string, reversal_of bigint,"
        " filename string, source_date string, row_in_file bigint",
    )
    audits = spark.createDataFrame(
        [(i, r[0], r[6], dt.datetime(2024, 2, 1), "duplicate" if "-02/" in r[6] else "valid") for i, r in enumerate(rows)],
        "audit_id bigint, entry_id bigint, file_path string, audited_at timestamp, verdict string",
    )
    out, metrics = models.audit_verdict_model(ledger, audits, num_trees=3)
    assert metrics["test_pairs"] == 8
    assert out.count() == 40
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
