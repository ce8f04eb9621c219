"""The duplicate report kept current run by run, from per-key state instead of all history.

Each run reads only the delivery files that arrived since the last one (a file
stream with an ``availableNow`` trigger) and adds them to its state:

* the key profile and the date totals, enough for every count, date and lag;
* the delivered rows with a key, each written once, in the part of its
  micro-batch;
* the counts of exact and changed copies so far. A batch can only change those
  of the keys that it brings, so just the rows of its repeated keys are compared,
  with and without the batch, and the difference is added.

A late file with an earlier date simply becomes the original of its keys, so
their copies, lags and dates are revised. State is numbered by micro-batch, so a
replayed batch rewrites the same part and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE
from ledgerqc.operators.copies import copy_change_counts
from ledgerqc.operators.duplicates import duplicate_keys
from ledgerqc.operators.key_filter import join_few_keys
from ledgerqc.plans.report import duplicate_report
from ledgerqc.session import stage
from ledgerqc.sinks.report import write_report
from ledgerqc.streaming.jobs import _run, _sub
from ledgerqc.streaming.keys import fold_keys
from ledgerqc.streaming.sources import delivery_stream
from ledgerqc.streaming.tables import VERSION, latest_version, write_version

_COUNTS = "exact_copies bigint, copies_with_changes bigint, columns_that_changed map<string,bigint>"


def _added(spark: SparkSession, parts: list[tuple[int, DataFrame | None]]) -> DataFrame:
    """The sum of one-row copy counts, each times its sign; columns without changes are left out."""
    exact, changed, columns = 0, 0, {}
    for sign, part in parts:
        row = part.first() if part is not None else None
        if row is not None:
            exact, changed = exact + sign * row["exact_copies"], changed + sign * row["copies_with_changes"]
            for name, n in row["columns_that_changed"].items():
                columns[name] = columns.get(name, 0) + sign * n
    return spark.createDataFrame([(exact, changed, {c: n for c, n in columns.items() if n})], _COUNTS)


def fold_copies(spark: SparkSession, state: str, batch: DataFrame, profile: DataFrame, key: str, batch_id: int) -> None:
    """Adds a micro-batch's rows to ``state`` and brings the copy counts there up to date."""
    k = F.col(f"`{key}`")
    rows_path, counts_path = _sub(state, "rows"), _sub(state, "copies")
    write_version(batch.filter(k.isNotNull()), rows_path, batch_id)
    brought = spark.read.schema(batch.schema).parquet(f"{rows_path}/{VERSION}={batch_id}").select(k)
    repeated = stage(duplicate_keys(batch, key, profile).select(k).join(brought, on=key, how="left_semi"), "repeated-keys")
    rows = spark.read.schema(batch.schema).parquet(rows_path).filter(F.col(VERSION) <= batch_id)
    rows = stage(join_few_keys(rows, repeated, key, how="left_semi"), "rows-of-repeated-keys")
    earlier = latest_version(spark, counts_path, before=batch_id)
    parts = [(1, earlier), (1, copy_change_counts(rows.drop(VERSION), key))]
    if earlier is not None:
        parts.append((-1, copy_change_counts(rows.filter(F.col(VERSION) < batch_id).drop(VERSION), key)))
    write_version(_added(spark, parts), counts_path, batch_id)


def run_incremental_report(
    spark: SparkSession, root: str, schema: T.StructType, key: str, state: str, checkpoint: str, output_dir: str
) -> DataFrame:
    """Folds newly arrived files into the state, writes ``duplicate_analysis.json`` and returns the report."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        profile, _ = fold_keys(spark, state, batch, key, batch_id)
        fold_copies(spark, state, batch, profile, key, batch_id)

    _run(spark, delivery_stream(spark, root, schema).writeStream.foreachBatch(fold), checkpoint)
    profile, totals, copies = (latest_version(spark, _sub(state, name)) for name in ("keys", "dates", "copies"))
    if copies is None:
        tags = [T.StructField(FILENAME, T.StringType()), T.StructField(SOURCE_DATE, T.StringType()), T.StructField(ROW_IN_FILE, T.LongType())]
        report = duplicate_report(spark.createDataFrame([], T.StructType([*schema.fields, *tags])), key)
    else:
        report = duplicate_report(profile, key, profile=profile, totals=totals, changes=copies)
    row = report.first()
    write_report(row, output_dir)
    return spark.createDataFrame([row], report.schema)
