"""Export options, output-path safety and path handling."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerqc.functions.paths import decoded_path, parent_folder, relative_to_root, valid_date
from ledgerqc.sinks.parquet import export_parquet, paths_overlap
from ledgerqc.sources.footers import file_footers, store_and_key


def test_paths_overlap():
    assert paths_overlap("/data/in", "/data/in/out")
    assert paths_overlap("/data/in/out", "/data/in")
    assert paths_overlap("file:/data/in", "/data/in")
    assert not paths_overlap("/data/in", "/data/input")
    assert not paths_overlap("s3a://bucket/in", "/bucket/in")
    assert paths_overlap("s3a://bucket/in", "s3a://bucket/in/x")


def test_single_file_export(spark, tmp_path):
    df = spark.range(100).select(F.col("id").alias("entry_id"), F.lit("2024-01-01/a.parquet").alias("filename"))
    out = str(tmp_path / "out")
    assert export_parquet(df.repartition(5), out, single_file=True) == 100
    parts = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(parts) == 1
    assert export_parquet(df, out) == 100  # replaces earlier output
    assert spark.read.parquet(out).count() == 100


def test_relative_paths_and_folders(spark):
    # Made-up file URIs as a scan reports them.
    rows = [
        ("file:/data/root/2024-01-01/a.parquet",),
        ("file:///data/root/resend%2024-03-21/b.parquet",),
        ("s3a://bucket/data/root/x%2By/c.parquet",),
        ("file:/data/root/top.parquet",),
    ]
    df = spark.createDataFrame(rows, "uri string")
    rel = relative_to_root(decoded_path("uri"), "/data/root")
    got = [tuple(r) for r in df.select(rel.alias("rel"), parent_folder(rel).alias("folder")).collect()]
    assert got == [
        ("2024-01-01/a.parquet", "2024-01-01"),
        ("resend 24-03-21/b.parquet", "resend 24-03-21"),
        ("x+y/c.parquet", "x+y"),
        ("top.parquet", ""),
    ]


def test_valid_dates(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("",), ("2023-13-01",)], "t string")
    got = [r[0] for r in df.select(valid_date("t")).collect()]
    assert [str(d) if d else None for d in got] == ["2024-02-29", None, None, None]


def test_files_are_found_by_store_and_plain_path():
    assert store_and_key("s3a://bucket/a b/2024-01-01/x#1.parquet") == ("s3://bucket/", "a b/2024-01-01/x#1.parquet")
    assert store_and_key("hdfs://name:8020/data/x.parquet") == ("hdfs://name:8020/", "data/x.parquet")
    assert store_and_key("file:/data/a b.parquet") == store_and_key("file:///data/a b.parquet") == ("file:///", "data/a b.parquet")


def test_footers_of_paths_with_spaces_and_signs(spark, tmp_path):
    folder = tmp_path / "in #1 50%" / "2024-01-01 late"
    folder.mkdir(parents=True)
    pq.write_table(pa.table({"a": [1]}), folder / "a+b ü.parquet")
    found = file_footers(spark, str(tmp_path / "in #1 50%")).collect()
    assert [(r["filename"], r["columns"], r["rows"]) for r in found] == [("2024-01-01 late/a+b ü.parquet", ["a"], 1)]
