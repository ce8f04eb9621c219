"""Golden values on a 16-row ledger written as a real delivery tree, and edge cases.

The ledger: four dated files; key A re-sent twice unchanged, B re-sent with a
new amount, D repeated inside one file, E re-sent with its status lost, and
two NULL-key rows. All rows are made up for the test.
"""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerqc.operators import checks, copies, dedupe, duplicates, schema
from ledgerqc.operators.keys import resolve_unique_key
from ledgerqc.plans.jobs import run_pipeline
from ledgerqc.plans.report import duplicate_report
from ledgerqc.sinks.report import report_dict, write_report
from ledgerqc.sources import file_footers, load_ledger

SMALL = {
    "2024-03-18": [("A", 10), ("B", 20), ("C", 30), ("D", 40), ("D", 40), (None, 1)],
    "2024-03-19": [("A", 10), ("E", 50), ("F", 60), ("G", 70), (None, 2)],
    "2024-03-25": [("A", 10), ("B", 25), ("E", 50, None), ("H", 80)],
    "2024-03-26": [("I", 90)],
}


def write_file(root: str, rel: str, table: pa.Table) -> None:
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def rows_table(rows) -> pa.Table:
    ids = [r[0] for r in rows]
    amounts = [r[1] for r in rows]
    status = [r[2] if len(r) > 2 else "posted" for r in rows]
    return pa.table({"entry_id": pa.array(ids, pa.string()), "amount": pa.array(amounts, pa.int64()),
                     "status": pa.array(status, pa.string())})


@pytest.fixture()
def small_root(tmp_path):
    root = str(tmp_path / "ledger")
    for day, rows in SMALL.items():
        write_file(root, f"{day}/part-0.parquet", rows_table(rows))
    return root


@pytest.fixture()
def small(spark, small_root):
    return load_ledger(spark, small_root, view_name=None)


def test_load_tags_rows(spark, small):
    assert small.columns == ["entry_id", "amount", "status", "filename", "source_date", "row_in_file"]
    got = checks.ingest_summary(small).first()
    assert (got["total_rows"], got["date_folders"]) == (16, 4)
    assert {r["filename"] for r in small.select("filename").distinct().collect()} == {
        f"{d}/part-0.parquet" for d in SMALL
    }


def test_checks(spark, small):
    nulls = {r["column_name"]: (r["present"], r["null_count"]) for r in checks.null_check(small).collect()}
    assert nulls == {"transaction_id": (False, None), "entry_id": (True, 2)}
    counts = [(r["source_date"], r["row_count"]) for r in checks.row_counts_by_date(small).collect()]
    assert [c for _, c in counts] == [6, 5, 4, 1]
    low = checks.low_volume_dates(small).collect()
    assert [(r["source_date"], r["median_row_count"]) for r in low] == [("2024-03-26", 4.5)]


def test_duplicate_operators(spark, small):
    key = resolve_unique_key(small)
    assert key == "entry_id"
    keys = {r["entry_id"]: r["appearances"] for r in duplicates.duplicate_keys(small, key).collect()}
    assert keys == {"A": 3, "B": 2, "D": 2, "E": 2}
    assert duplicates.duplicated_rows(small, key).count() == 9
    assert duplicates.most_affected_date(small, key).first()["source_date"] == "2024-03-18"
    lags = {r["entry_id"]: r["lag_days"] for r in duplicates.duplicate_timeline(small, key).collect()}
    assert lags == {"A": 7, "B": 7, "D": 0, "E": 6}
    kept = dedupe.keep_latest(small, key)
    assert kept.count() == 10
    assert kept.agg(F.sum("amount")).first()[0] == 457
    summary = dedupe.removal_summary(small, key).first()
    assert (summary["kept_rows"], summary["removed_rows"]) == (10, 6)
    assert dedupe.keep_latest(small, key, "keep").count() == 11


def test_report_matches_golden_json(spark, small, tmp_path):
    report = duplicate_report(small, "entry_id").first()
    path = write_report(report, str(tmp_path / "out"))
    with open(path) as fh:
        body = json.load(fh)
    assert list(body) == [
        "total_rows", "unique_ids", "duplicate_rows", "duplicate_rate_pct", "appearances_distribution",
        "top_duplicate_ids", "duplicates_per_date", "average_lag_days", "lag_distribution", "exact_copies",
        "copies_with_changes", "columns_that_changed",
    ]
    assert body == {
        "total_rows": 16, "unique_ids": 9, "duplicate_rows": 7, "duplicate_rate_pct": 43.75,
        "appearances_distribution": [
            {"appearances": 1, "number_of_ids": 5}, {"appearances": 2, "number_of_ids": 4},
            {"appearances": 3, "number_of_ids": 1},
        ],
        "top_duplicate_ids": [
            {"entry_id": "A", "appearances": 3}, {"entry_id": "B", "appearances": 2},
            {"entry_id": "D", "appearances": 2}, {"entry_id": "E", "appearances": 2},
            {"entry_id": None, "appearances": 2}, {"entry_id": "C", "appearances": 1},
            {"entry_id": "F", "appearances": 1}, {"entry_id": "G", "appearances": 1},
            {"entry_id": "H", "appearances": 1}, {"entry_id": "I", "appearances": 1},
        ],
        "duplicates_per_date": [
            {"source_date": "2024-03-18", "duplicate_rows": 4},
            {"source_date": "2024-03-25", "duplicate_rows": 3},
            {"source_date": "2024-03-19", "duplicate_rows": 2},
        ],
        "average_lag_days": 5.0,
        "lag_distribution": {"7": 2, "0": 1, "6": 1},
        "exact_copies": 3, "copies_with_changes": 2,
        "columns_that_changed": {"amount": 1, "status": 1},
    }
    assert list(body["lag_distribution"]) == ["7", "0", "6"]


def test_report_laws(spark, small):
    key = "entry_id"
    dist = duplicates.appearances_distribution(small, key).collect()
    assert sum(r["appearances"] * r["number_of_ids"] for r in dist) == 16
    per_date = sum(r["duplicate_rows"] for r in duplicates.duplicates_per_date(small, key).collect())
    summary = duplicates.duplicate_summary(small, key).first()
    n_null = 2
    assert per_date == summary["duplicate_rows"] - n_null + duplicates.duplicate_keys(small, key).count()
    c = copies.copy_change_counts(small, key).first()
    assert c["exact_copies"] + c["copies_with_changes"] + n_null == summary["duplicate_rows"]


def test_keep_latest_is_idempotent_and_partition_free(spark, small):
    once = dedupe.keep_latest(small, "entry_id")
    twice = dedupe.keep_latest(once, "entry_id")
    shuffled = dedupe.keep_latest(small.repartition(7), "entry_id")
    cols = ["entry_id", "amount", "status", "filename", "row_in_file"]

    def rows(df):
        return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())

    assert rows(once) == rows(twice) == rows(shuffled)


def test_full_run_on_tree(spark, small_root, tmp_path):
    result = run_pipeline(spark, small_root, str(tmp_path / "out"))
    assert result["total_rows"] == 16 and result["exported_rows"] == 16
    assert result["null_counts"] == {"entry_id": 2}
    assert result["low_volume_dates"] == ["2024-03-26"]
    removal = run_pipeline(spark, small_root, str(tmp_path / "out2"), remove=True)
    assert (removal["kept_rows"], removal["removed_rows"]) == (10, 6)
    assert removal["null_counts"] == {"entry_id": 1}
    back = spark.read.parquet(removal["export_path"])
    assert back.columns == ["entry_id", "amount", "status", "filename", "source_date"]
    with pytest.raises(ValueError):
        run_pipeline(spark, small_root, os.path.join(small_root, "out"))


# Edge cases ------------------------------------------------------------------


def test_key_resolution(spark):
    both = spark.createDataFrame([(1, 2)], "transaction_id bigint, entry_id bigint")
    assert resolve_unique_key(both) == "transaction_id"
    assert resolve_unique_key(both, "x") == "entry_id"
    neither = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError, match="id"):
        resolve_unique_key(neither)
    nulls = {r["column_name"]: r["present"] for r in checks.null_check(neither).collect()}
    assert nulls == {"transaction_id": False, "entry_id": False}


def test_no_duplicates_and_one_null_key(spark, tmp_path):
    root = str(tmp_path / "t")
    write_file(root, "2024-01-01/a.parquet", rows_table([("A", 1), ("B", 2), (None, 3)]))
    df = load_ledger(spark, root, None)
    assert duplicates.duplicate_summary(df, "entry_id").first()["duplicate_rows"] == 1
    assert duplicates.duplicates_per_date(df, "entry_id").count() == 0
    assert duplicates.most_affected_date(df, "entry_id").first()["source_date"] == "none"
    assert duplicates.average_lag(df, "entry_id").first()["average_lag_days"] == 0.0
    assert duplicates.top_duplicate_ids(df, "entry_id").count() == 3


def test_same_day_tie_keeps_later_file(spark, tmp_path):
    root = str(tmp_path / "t")
    write_file(root, "2024-01-01/part-0.parquet", rows_table([("A", 1)]))
    write_file(root, "2024-01-01/part-1.parquet", rows_table([("A", 2)]))
    kept = dedupe.keep_latest(load_ledger(spark, root, None), "entry_id").collect()
    assert [r["filename"] for r in kept] == ["2024-01-01/part-1.parquet"]


def test_path_dates(spark, tmp_path):
    root = str(tmp_path / "t")
    for rel in ["2024-03-18/export-2024-03-20.parquet", "misc/a.parquet", "2024-13-45/a.parquet",
                "batch 24-03-21/a.parquet", "a+b 2024-01-02/x.parquet", "_tmp/a.parquet", "2024-01-01/.a.parquet"]:
        write_file(root, rel, rows_table([("A", 1)]))
    got = {r["filename"]: r["source_date"] for r in load_ledger(spark, root, None).collect()}
    assert got == {
        "2024-03-18/export-2024-03-20.parquet": "2024-03-18",
        "misc/a.parquet": "",
        "2024-13-45/a.parquet": "2024-13-45",
        "batch 24-03-21/a.parquet": "",
        "a+b 2024-01-02/x.parquet": "2024-01-02",
    }


def test_no_files_and_no_rows(spark, tmp_path):
    empty = str(tmp_path / "empty")
    os.makedirs(empty)
    assert schema.schema_drift(file_footers(spark, empty)).count() == 0
    with pytest.raises(FileNotFoundError):
        load_ledger(spark, empty, None)
    root = str(tmp_path / "zero")
    write_file(root, "2024-01-01/a.parquet", rows_table([]))
    df = load_ledger(spark, root, None)
    s = duplicates.duplicate_summary(df, "entry_id").first()
    assert (s["total_rows"], s["unique_ids"], s["duplicate_rows"], s["duplicate_rate_pct"]) == (0, 0, 0, 0.0)
    assert checks.low_volume_dates(df).count() == 0


def test_rounding_is_half_even_on_binary_value():
    body = report_dict({"duplicate_rate_pct": 0.125, "average_lag_days": 0.25})
    assert body["average_lag_days"] == 0.2
    assert report_dict({"average_lag_days": 0.35})["average_lag_days"] == 0.3


def test_name_and_type_drift(spark, tmp_path):
    root = str(tmp_path / "t")
    base = pa.table({"a": pa.array([1], pa.int64()), "b": pa.array(["x"])})
    write_file(root, "2024-01-01/a.parquet", base)
    write_file(root, "2024-01-02/a.parquet", base.select(["b", "a"]))
    write_file(root, "2024-01-03/a.parquet", base.append_column("c", pa.array([1.0])))
    write_file(root, "2024-01-04/a.parquet", base.select(["a"]))
    write_file(root, "2024-01-05/a.parquet", pa.table({"a": pa.array(["1"]), "b": pa.array(["x"])}))
    write_file(root, "2024-01-10/a.parquet", base)
    footers = file_footers(spark, root)
    flags = {r["filename"]: r["matches"] for r in schema.schema_drift(footers).collect()}
    assert flags == {"2024-01-02/a.parquet": False, "2024-01-03/a.parquet": False, "2024-01-04/a.parquet": False,
                     "2024-01-05/a.parquet": True, "2024-01-10/a.parquet": True}
    types = {(r["filename"], r["column_name"]): (r["expected_type"], r["got_type"])
             for r in schema.schema_type_drift(footers).collect()}
    assert types == {("2024-01-03/a.parquet", "c"): (None, "double"),
                     ("2024-01-04/a.parquet", "b"): ("string", None),
                     ("2024-01-05/a.parquet", "a"): ("bigint", "string")}


def test_baseline_orders_paths_by_parts(spark, tmp_path):
    root = str(tmp_path / "t")
    write_file(root, "a-b/x.parquet", pa.table({"late": [1]}))
    write_file(root, "a/z.parquet", pa.table({"first": [1]}))
    base = schema.baseline_file(file_footers(spark, root)).first()
    assert base["filename"] == "a/z.parquet"


def test_volume_boundary(spark):
    def flagged(counts):
        df = spark.createDataFrame(
            [(f"2024-01-0{i + 1}", c) for i, c in enumerate(counts)], "source_date string, row_count bigint"
        )
        return [r["row_count"] for r in checks.low_volume_dates(df, counts=df).collect()]

    assert flagged([5, 10, 10]) == []
    assert flagged([4, 10, 10]) == [4]


def test_rich_payload_round_trip_and_copies(spark, tmp_path):
    root = str(tmp_path / "t")
    # Made-up rows with decimal, timestamp, list, map and struct values.
    t = pa.table({
        "entry_id": pa.array([1, 1, 2], pa.int64()),
        "amount": pa.array([Decimal("1.10"), Decimal("1.10"), Decimal("2.00")], pa.decimal128(18, 2)),
        "ts": pa.array([1, 1, 2], pa.timestamp("us")),
        "tags": pa.array([["a"], ["a"], []], pa.list_(pa.string())),
        "attrs": pa.array([[("k", 1)], [("k", 2)], []], pa.map_(pa.string(), pa.int64())),
        "nested": pa.array([{"x": 1}, {"x": 1}, {"x": None}], pa.struct([("x", pa.int64())])),
    })
    write_file(root, "2024-01-01/a.parquet", t.slice(0, 1))
    write_file(root, "2024-01-02/a.parquet", t.slice(1, 2))
    df = load_ledger(spark, root, None)
    c = copies.copy_change_counts(df, "entry_id").first()
    assert (c["exact_copies"], c["copies_with_changes"], c["columns_that_changed"]) == (0, 1, {"attrs": 1})
    kept = copies.drop_exact_copies(df, "entry_id")
    assert kept.count() == 3
    from ledgerqc.sinks.parquet import export_parquet

    out = str(tmp_path / "out")
    assert export_parquet(df, out, input_root=root) == 3
    back = spark.read.parquet(out)
    assert dict(back.dtypes)["amount"] == "decimal(18,2)"
    assert dict(back.dtypes)["ts"] == "timestamp_ntz"
    assert back.filter(F.col("entry_id") == 1).select(F.max(F.size("tags"))).first()[0] == 1


def test_version_history_of_a_hot_key_matches_brute_force(spark, tmp_path):
    root = str(tmp_path / "t")
    files = ["2024-01-02/b.parquet", "2024-01-01/a.parquet", "2024-01-01/c.parquet", "misc/u.parquet",
             "2024-13-01/x.parquet", "2024-01-05/a.parquet"]
    expected = []
    for i, rel in enumerate(files):
        rows = [("HOT", 10 * i + j) for j in range(30)] + [("K", i)]
        write_file(root, rel, rows_table(rows))
    df = load_ledger(spark, root, None)
    got = dedupe.version_history(df, "entry_id").orderBy("entry_id", "version_no").collect()
    import datetime as dt

    def valid(text):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None

    for key in ("HOT", "K"):
        rows = [(valid(rel.split("/")[0][:10]), rel, pos) for rel in files
                for pos in range(31) if (key == "HOT" and pos < 30) or (key == "K" and pos == 30)]
        rows.sort(key=lambda r: (r[0] is None, r[0] or dt.date.min, r[1], r[2]))
        for n, (d, rel, _) in enumerate(rows):
            nxt = rows[n + 1][0] if n + 1 < len(rows) else None
            expected.append((key, n + 1, rel, d, nxt))
    assert [(r["entry_id"], r["version_no"], r["filename"], r["valid_from"], r["valid_to"]) for r in got] == expected
