"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from ledgerqc.operators import checks, copies, dedupe, duplicates
from ledgerqc.plans.report import duplicate_report
from ledgerqc.sources.tables import ledger_entries
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ledger(spark):
    return ledger_entries(spark, os.path.join(data_root(), "sf0.01"))


@pytest.fixture(scope="module")
def unordered(spark):
    return ledger_entries(spark, os.path.join(data_root(), "sf0.01"), with_position=False)


def test_keep_latest_limits_each_key_before_the_shuffle(ledger):
    text = plan(dedupe.keep_latest(ledger, "entry_id"))
    partial = text.find("WindowGroupLimit")
    assert "Partial" in text and partial >= 0
    lines = text.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    partial_line = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert partial_line > exchange  # deeper in the tree: runs before the exchange


def test_narrow_statistics_read_only_their_columns(unordered):
    text = plan(duplicates.duplicates_per_date(unordered, "entry_id"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(set(s.split(",")) <= {"entry_id:bigint", "file_path:string"} for s in schemas)


def test_core_operators_stay_in_the_jvm(ledger):
    key = "entry_id"
    for df in (
        duplicate_report(ledger, key, profile=duplicates.key_profile(ledger, key)),
        copies.copy_change_details(ledger, key),
        copies.drop_exact_copies(ledger, key),
        dedupe.version_history(ledger, key),
        checks.date_health_profile(ledger, key),
        checks.null_profile_by_date(ledger),
    ):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_aggregates_combine_before_the_shuffle(ledger):
    text = plan(duplicates.key_profile(ledger, "entry_id"))
    assert "partial_count" in text and "HashAggregate" in text and "SortAggregate" not in text
    assert text.count("Exchange") == 1


def test_no_broadcast_planned_from_file_size_estimates(spark, ledger):
    # With the recommended settings the static plan broadcasts no side built from ledger rows;
    # only AQE may, after measuring it.
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    text = plan(copies.copy_change_details(ledger, "entry_id"))
    assert "isFinalPlan=false" in text
    assert "BroadcastHashJoin" not in text and "BroadcastExchange" not in text


def test_copy_comparison_reads_whole_rows_of_repeated_keys_only(spark, ledger):
    pairs = copies.copy_pairs(ledger, "entry_id")
    wide_scans = [line for line in plan(pairs).splitlines() if "FileScan" in line and "narrative" in line]
    assert wide_scans and all("repeated-keys" in line for line in wide_scans)


def test_copies_of_one_key_are_compared_in_several_tasks(spark):
    # Made-up rows: half of them are one entry delivered again and again.
    rows = spark.range(0, 40_000, numPartitions=8).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("entry_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"),
        F.lit("2024-01-01/a.parquet").alias("filename"), F.lit("2024-01-01").alias("source_date"), F.col("id").alias("row_in_file"),
    )
    settings = {
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.files.maxPartitionBytes": "256k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        tasks = copies.copy_pairs(rows, "entry_id").groupBy(F.spark_partition_id()).agg(
            F.count_if(F.size("changed_columns") > 0).alias("count")
        ).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(t["count"] for t in tasks) == 20_000
    assert len(tasks) > 3 and max(t["count"] for t in tasks) < 10_000
