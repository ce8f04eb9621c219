"""Late files, emptied results, long paths and odd values. All rows are made up for these tests."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerqc.__main__ import main
from ledgerqc.operators.graph import component_labels
from ledgerqc.operators.models import amount_anomaly_scores
from ledgerqc.sources import load_ledger
from ledgerqc.sources.footers import file_footers
from ledgerqc.streaming import jobs
from ledgerqc.streaming.tables import latest_version, write_version
from tests.test_streaming_jobs import SCHEMA, deliver


def test_a_file_copied_with_an_old_time_is_still_read(spark, tmp_path):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    deliver(land, "2024-01-02/a.parquet", [(1, 10, "posted")])
    jobs.run_incremental_load(spark, land, SCHEMA, f"{out}/ledger", f"{out}/ckpt")
    deliver(land, "2024-01-01/late.parquet", [(2, 20, "posted")])
    weeks_ago = time.time() - 40 * 86400
    os.utime(f"{land}/2024-01-01/late.parquet", (weeks_ago, weeks_ago))
    jobs.run_incremental_load(spark, land, SCHEMA, f"{out}/ledger", f"{out}/ckpt")
    assert sorted(r["entry_id"] for r in spark.read.parquet(f"{out}/ledger").collect()) == [1, 2]


def test_an_empty_version_replaces_the_one_before(spark, tmp_path):
    path = str(tmp_path / "alerts")
    write_version(spark.range(2), path, 0)
    write_version(spark.range(0), path, 1)
    assert latest_version(spark, path).count() == 0
    assert latest_version(spark, path, before=1).count() == 2


def test_compact_when_only_empty_files_came(spark, tmp_path):
    land, table = str(tmp_path / "land"), str(tmp_path / "table")
    deliver(land, "2024-01-02/a.parquet", [])
    jobs.run_upsert(spark, land, SCHEMA, "entry_id", table, str(tmp_path / "ckpt"))
    jobs.compact(spark, table, "entry_id", SCHEMA)
    assert jobs.current_state(spark, table, "entry_id", SCHEMA).count() == 0


def test_a_long_path_is_one_component(spark):
    order = [i // 2 if i % 2 == 0 else 499 - i // 2 for i in range(500)]  # the smallest next to the largest
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a bigint, b bigint")
    rows = component_labels(links).collect()
    assert len(rows) == 500
    assert {r["component"] for r in rows} == {0}


def test_old_timestamps_and_columns_of_later_files(spark, tmp_path):
    root = str(tmp_path)
    os.makedirs(f"{root}/2024-01-01")
    times = pa.table({"at": pa.array([0], pa.timestamp("us"))})
    pq.write_table(times, f"{root}/2024-01-01/a.parquet", use_deprecated_int96_timestamps=True)
    os.makedirs(f"{root}/2024-01-02")
    pq.write_table(pa.table({"more": [1]}), f"{root}/2024-01-02/b.parquet")
    assert {r["types"][0] for r in file_footers(spark, root).collect()} == {"timestamp", "bigint"}
    assert {"at", "more"} <= set(load_ledger(spark, root).columns)


def test_amounts_without_an_entry_type_are_scored(spark):
    amounts = [10, 11, 12, 10, 11, 12, 1_000_000, None]
    rows = [(i, "f", 1, None, a) for i, a in enumerate(amounts)]
    ledger = spark.createDataFrame(rows, "entry_id bigint, filename string, account_id bigint, entry_type string, amount bigint")
    scored = {r["entry_id"]: r for r in amount_anomaly_scores(ledger).collect()}
    assert scored[6]["is_anomaly"]
    assert scored[7]["anomaly_score"] is None


def test_both_jobs_from_the_command_line(spark, tmp_path, capsys):
    land, out = str(tmp_path / "land"), str(tmp_path / "out")
    for i in range(3):
        deliver(land, f"2024-01-0{i + 1}/a.parquet", [(1, 10, "posted"), (i + 2, 5, None)])
    for i in range(25):
        os.makedirs(f"{land}/2024-02-01", exist_ok=True)
        pq.write_table(pa.table({"entry_id": pa.array([100 + i], pa.int64())}), f"{land}/2024-02-01/{i:02}.parquet")
    main(["run", land, out])
    assert '"total_rows": 31' in capsys.readouterr().out
    mismatches = spark.read.parquet(f"{out}/schema_mismatches.parquet")
    assert mismatches.filter(F.size("got") == 1).count() == 25
    main(["report", land, f"{out}/report"])
    assert '"duplicate_rows": 2' in capsys.readouterr().out


def test_columns_of_all_files_stay_when_types_differ(spark, scratch):
    deliveries = {
        "2024-01-01/a [1]": "SELECT 1 AS id, 'x' AS only_a, named_struct('p', 1) AS s, 5 AS mixed",
        "2024-01-02/b": "SELECT 5000000000 AS id, 2.5D AS only_b, named_struct('p', 2L, 'q', 'y') AS s, 'six' AS mixed",
        "2024-01-03/c": "SELECT 3 AS id, true AS only_c",
    }
    for folder, query in deliveries.items():
        spark.sql(query).coalesce(1).write.parquet(f"{scratch}/{folder}")
    ledger = load_ledger(spark, scratch, view_name=None)
    rows = ledger.orderBy("source_date").select("id", "only_a", "only_b", "only_c", "s.p", "s.q", "mixed", "source_date", "row_in_file")
    assert [tuple(r) for r in rows.collect()] == [
        (1, "x", None, None, 1, None, "5", "2024-01-01", 0),
        (5_000_000_000, None, 2.5, None, 2, "y", "six", "2024-01-02", 0),
        (3, None, None, True, None, None, None, "2024-01-03", 0),
    ]
