"""Streaming jobs on small built trees: files arrive between runs, runs restart from checkpoints.

All rows are made up for the test.
"""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from ledgerqc.session import setting
from ledgerqc.streaming import jobs
from ledgerqc.streaming.report import run_incremental_report

SCHEMA = T.StructType(
    [T.StructField("entry_id", T.LongType()), T.StructField("amount", T.LongType()), T.StructField("status", T.StringType())]
)


def deliver(root: str, rel: str, rows) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    table = pa.table(
        {
            "entry_id": pa.array([r[0] for r in rows], pa.int64()),
            "amount": pa.array([r[1] for r in rows], pa.int64()),
            "status": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, path)


def test_ingest_routes_and_resumes(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliver(land, "2024-01-02/a.parquet", [(1, 10, "posted"), (2, 20, "posted")])
    deliver(land, "misc/b.parquet", [(3, 30, "posted")])
    jobs.run_ingest(spark, land, SCHEMA, f"{out}/ledger", f"{out}/quarantine", ckpt)
    deliver(land, "2024-01-01/late.parquet", [(1, 11, "posted")])
    deliver(land, "2024-02-30/c.parquet", [(4, 40, None)])
    jobs.run_ingest(spark, land, SCHEMA, f"{out}/ledger", f"{out}/quarantine", ckpt)
    jobs.run_ingest(spark, land, SCHEMA, f"{out}/ledger", f"{out}/quarantine", ckpt)
    ledger = sorted((r["entry_id"], r["source_date"]) for r in spark.read.parquet(f"{out}/ledger").collect())
    assert ledger == [(1, "2024-01-01"), (1, "2024-01-02"), (2, "2024-01-02")]
    quarantine = sorted((r["entry_id"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert quarantine == [(3, "no_date"), (4, "bad_date")]


def test_duplicate_state_revises_earlier_dates(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliver(land, "2024-01-01/a.parquet", [(1, 10, "posted"), (2, 20, "posted"), (None, 0, "posted")])
    jobs.run_duplicate_state(spark, land, SCHEMA, "entry_id", out, ckpt)
    assert jobs.duplicates_per_date_now(spark, out).count() == 0
    deliver(land, "2024-01-08/resend.parquet", [(1, 10, "posted")])
    jobs.run_duplicate_state(spark, land, SCHEMA, "entry_id", out, ckpt)
    per_date = {r["source_date"]: r["duplicate_rows"] for r in jobs.duplicates_per_date_now(spark, out).collect()}
    assert per_date == {"2024-01-01": 1, "2024-01-08": 1}
    summary = jobs.duplicate_summary_now(spark, out).first()
    assert (summary["total_rows"], summary["unique_ids"], summary["duplicate_rows"]) == (4, 2, 2)
    assert summary["most_affected_date"] == "2024-01-01"


def test_upsert_keeps_the_latest_version_whatever_the_arrival(spark, tmp_path):
    land, table, ckpt = str(tmp_path / "land"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    deliver(land, "2024-01-05/a.parquet", [(1, 15, "corrected"), (None, 1, "posted")])
    jobs.run_upsert(spark, land, SCHEMA, "entry_id", table, ckpt, "keep")
    deliver(land, "2024-01-01/late.parquet", [(1, 10, "posted"), (None, 2, "posted")])
    jobs.run_upsert(spark, land, SCHEMA, "entry_id", table, ckpt, "keep")
    jobs.compact(spark, table, "entry_id", SCHEMA, "keep")
    deliver(land, "2024-01-09/b.parquet", [(2, 20, "posted")])
    jobs.run_upsert(spark, land, SCHEMA, "entry_id", table, ckpt, "keep")
    state = sorted(
        ((r["entry_id"] or 0), r["amount"]) for r in jobs.current_state(spark, table, "entry_id", SCHEMA, "keep").collect()
    )
    assert state == [(0, 1), (0, 2), (1, 15), (2, 20)]


def test_incremental_report_counts_each_file_once(spark, tmp_path):
    land, state, ckpt, out = (str(tmp_path / n) for n in ("land", "state", "ckpt", "out"))
    deliver(land, "2024-01-03/a.parquet", [(1, 10, "posted"), (2, 20, "posted")])
    first = run_incremental_report(spark, land, SCHEMA, "entry_id", state, ckpt, out).first()
    assert (first["total_rows"], first["duplicate_rows"], first["exact_copies"]) == (2, 0, 0)
    # A late file with an earlier date becomes the original of key 1.
    deliver(land, "2024-01-01/late.parquet", [(1, 9, "posted")])
    second = run_incremental_report(spark, land, SCHEMA, "entry_id", state, ckpt, out).first()
    again = run_incremental_report(spark, land, SCHEMA, "entry_id", state, ckpt, out).first()
    assert second == again
    assert (second["total_rows"], second["duplicate_rows"], second["copies_with_changes"]) == (3, 1, 1)
    assert second["columns_that_changed"] == {"amount": 1}
    assert second["average_lag_days"] == 2.0
    assert os.path.exists(os.path.join(out, "duplicate_analysis.json"))


@pytest.fixture()
def no_call_per_key(monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("one Python call per key does not scale to many keys")

    monkeypatch.setattr("pyspark.sql.GroupedData.applyInPandasWithState", refuse)


def test_key_state_needs_no_python_call_per_key(spark, tmp_path, no_call_per_key):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    deliver(land, "2024-01-01/a.parquet", [(1, 10, "posted"), (2, 20, "posted")])
    deliver(land, "2024-01-01/b.parquet", [(2, 20, "posted")])
    jobs.run_duplicate_state(spark, land, SCHEMA, "entry_id", out, ckpt)
    assert jobs.duplicate_summary_now(spark, out).first()["duplicate_rows"] == 1


def test_duplicates_per_date_count_over_three_runs(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rel, rows in (
        ("2024-01-01/a.parquet", [(1, 10, "posted"), (1, 10, "posted"), (2, 20, "posted")]),
        ("misc/b.parquet", [(2, 20, "posted"), (None, 0, None)]),
        ("2024-01-02/c.parquet", [(1, 10, "posted"), (3, 30, "posted")]),
    ):
        deliver(land, rel, rows)
        jobs.run_duplicate_state(spark, land, SCHEMA, "entry_id", out, ckpt)
    got = {r["source_date"]: r["duplicate_rows"] for r in jobs.duplicates_per_date_now(spark, out).collect()}
    assert got == {"2024-01-01": 3, "": 1, "2024-01-02": 1}


def test_resend_alerts_name_the_first_arrival_over_runs(spark, tmp_path, no_call_per_key):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    files = ["2024-01-02/a.parquet", "2024-01-01/late.parquet", "2024-01-03/b.parquet", "unlisted.parquet"]
    arrivals = [(f, datetime(2024, 1, 2, hours)) for f, hours in zip(files, (1, 3, 8), strict=False)]
    manifest = spark.createDataFrame(arrivals, "file_path string, delivered_at timestamp")
    key_rows = [[1, 2, 2, None], [1, 3], [3, 1, 4], [4, 5, 5]]
    for rel, keys in zip(files, key_rows, strict=True):
        deliver(land, rel, [(k, 0, "posted") for k in keys])
        jobs.run_resend_alerts(spark, land, SCHEMA, manifest, "entry_id", out, ckpt)
    a, late, b, unlisted = files
    got = sorted(tuple(r) for r in jobs.resend_alerts(spark, out).collect())
    assert got == [
        (1, late, a, 2), (1, b, a, 7), (2, a, a, 0), (3, b, late, 5), (4, unlisted, b, None), (5, unlisted, unlisted, None),
    ]


def test_incremental_report_writes_only_the_new_rows(spark, tmp_path):
    land, state, ckpt, out = (str(tmp_path / n) for n in ("land", "state", "ckpt", "out"))
    deliver(land, "2024-01-03/a.parquet", [(1, 10, "posted"), (1, 10, "posted"), (2, 20, "posted")])
    run_incremental_report(spark, land, SCHEMA, "entry_id", state, ckpt, out)
    deliver(land, "2024-01-01/late.parquet", [(1, 9, "posted"), (None, 5, None)])
    report = run_incremental_report(spark, land, SCHEMA, "entry_id", state, ckpt, out).first()
    assert (report["exact_copies"], report["copies_with_changes"], report["columns_that_changed"]) == (0, 2, {"amount": 2})
    assert spark.read.parquet(f"{state}/rows/v=1").count() == 1


def most_tasks(spark, land: str, run) -> int:
    """The tasks of the largest stage while ``run`` takes in 80 files of one row."""
    for i in range(80):
        deliver(land, f"2024-01-01/part-{i:03d}.parquet", [(i, 10, "posted")])
    context = spark.sparkContext
    tracker = context.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", "last-job-before")
    context.parallelize([1]).count()
    last = max(i for job in tracker.getJobIdsForGroup("last-job-before") for i in tracker.getJobInfo(job).stageIds)
    context.setLocalProperty("spark.jobGroup.id", None)
    run()
    stages = [found for i in range(last + 1, last + 100) if (found := tracker.getStageInfo(i))]
    return max(stage.numTasks for stage in stages)


def test_a_batch_of_many_files_needs_no_task_per_file(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    assert most_tasks(spark, land, lambda: jobs.run_duplicate_state(spark, land, SCHEMA, "entry_id", out, ckpt)) < 80
    assert jobs.duplicate_summary_now(spark, out).first()["total_rows"] == 80
    assert spark.conf.get(name) == before


def test_loading_many_files_needs_no_task_per_file(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    assert most_tasks(spark, land, lambda: jobs.run_incremental_load(spark, land, SCHEMA, out, ckpt)) < 80
    assert spark.read.parquet(out).count() == 80


def test_ingesting_many_files_needs_no_task_per_file(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    tables = (f"{out}/ledger", f"{out}/quarantine")
    assert most_tasks(spark, land, lambda: jobs.run_ingest(spark, land, SCHEMA, *tables, ckpt)) < 80
    assert spark.read.parquet(f"{out}/ledger").count() == 80


def test_a_task_loads_more_than_a_few_small_files(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(80):
        deliver(land, f"2024-01-01/part-{i:03d}.parquet", [(i, 10, "posted")])
    with setting(spark, "spark.sql.files.maxPartitionBytes", "16m"):
        jobs.run_incremental_load(spark, land, SCHEMA, out, ckpt)
    table = spark.read.parquet(out)
    assert table.count() == 80
    assert len(table.inputFiles()) < 80 / 4


def test_ingesting_from_many_folders_needs_no_task_per_folder(spark, tmp_path):
    land, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i in range(80):
        deliver(land, f"2024-01-02/sender-{i:03d}/a.parquet", [(i, 10, "posted")])
    tables = (f"{out}/ledger", f"{out}/quarantine")
    assert most_tasks(spark, land, lambda: jobs.run_ingest(spark, land, SCHEMA, *tables, ckpt)) < 80
    assert spark.read.parquet(f"{out}/ledger").count() == 160


def test_only_keys_that_came_again_are_compared_with_the_table(spark, tmp_path):
    land, table, ckpt = str(tmp_path / "land"), str(tmp_path / "t"), str(tmp_path / "ckpt")
    for rel, rows in (
        ("2024-01-02/a.parquet", [(1, 10, None), (2, 20, None), (3, 30, None), (None, 0, None)]),
        ("2024-01-03/b.parquet", [(1, 11, None), (4, 40, None), (None, 1, None)]),
        ("2024-01-01/late.parquet", [(2, 19, None), (5, 50, None)]),
    ):
        deliver(land, rel, rows)
        jobs.run_upsert(spark, land, SCHEMA, "entry_id", table, ckpt, "keep")
        jobs.compact(spark, table, "entry_id", SCHEMA, "keep")
    state = jobs.current_state(spark, table, "entry_id", SCHEMA, "keep")
    assert "Exchange" not in state._jdf.queryExecution().executedPlan().toString()
    got = sorted((r["entry_id"] or 0, r["amount"]) for r in state.collect())
    assert got == [(0, 0), (0, 1), (1, 11), (2, 20), (3, 30), (4, 40), (5, 50)]
