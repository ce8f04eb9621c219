"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerqc.operators import duplicates
from ledgerqc.plans import table_jobs as tj
from ledgerqc.sources.tables import ledger_entries
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_distinct_keys_within_two_percent(spark, folder):
    est = tj.estimated_duplicate_summary(spark, folder).first()
    exact = tj.summary_of_duplicates(spark, folder).first()
    assert est["total_rows"] == exact["total_rows"]
    assert abs(est["est_unique_ids"] - exact["unique_ids"]) <= 0.02 * exact["unique_ids"]


def test_keys_per_date_within_five_percent(spark, folder):
    ledger = ledger_entries(spark, folder)
    est = {r["source_date"]: r for r in tj.estimated_keys_per_date(spark, folder).collect()}
    exact = ledger.groupBy("source_date").agg(F.count("*").alias("n"), F.count_distinct("entry_id").alias("k"))
    for r in exact.collect():
        e = est[r["source_date"]]
        assert e["row_count"] == r["n"]
        assert abs(e["est_distinct_keys"] - r["k"]) <= 0.05 * r["k"]


def test_top_keys_within_bounds(spark, folder):
    ledger = ledger_entries(spark, folder)
    sizes = duplicates.key_profile(ledger, "entry_id").select("entry_id", "appearances").collect()
    n = sum(r["appearances"] for r in sizes)
    true = {r["entry_id"]: r["appearances"] for r in sizes}
    ranked = sorted(true.values(), reverse=True)
    c10 = ranked[min(9, len(ranked) - 1)]
    got = tj.estimated_top_keys(spark, folder).collect()
    assert len(got) == min(10, len(true))
    eps = 0.001 * n
    for r in got:
        c = true[r["entry_id"]]
        assert c >= c10 - eps
        assert abs(r["est_appearances"] - c) <= eps
    returned = {r["entry_id"] for r in got}
    for k, c in true.items():
        if c > c10 + eps:
            assert k in returned


def test_low_volume_within_rank_window(spark, folder):
    counts = sorted(r["row_count"] for r in tj.rows_per_date(spark, folder).collect())
    d = len(counts)
    lo = counts[max(0, math.floor(0.5 * d - 0.01 * d - 1))]
    hi = counts[min(d - 1, math.ceil(0.5 * d + 0.01 * d + 1))]
    flagged = {r["source_date"]: r["row_count"] for r in tj.estimated_low_volume(spark, folder).collect()}
    for r in tj.rows_per_date(spark, folder).collect():
        if r["row_count"] < 0.5 * lo:
            assert r["source_date"] in flagged
        if r["row_count"] >= 0.5 * hi:
            assert r["source_date"] not in flagged


def test_lag_quantiles_within_rank_window(spark, folder):
    lags = sorted(r["lag_days"] for r in tj.resend_timeline(spark, folder).collect() if r["lag_days"] is not None)
    k = len(lags)
    for r in tj.estimated_lag_quantiles(spark, folder).collect():
        target = r["p"] * k
        ranks = [i for i, v in enumerate(lags) if v == r["lag_days"]]
        assert ranks and min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2)) <= 0.01 * k + 1
