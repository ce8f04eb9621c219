"""Streaming and incremental jobs over delivery files as they arrive.

Each ``run_*`` function processes every file that arrived since its last run
(an ``availableNow`` trigger) and returns; run it on a schedule or in a loop.
Progress lives in the checkpoint folder, so a stopped job resumes without
loss or double counting:

* row tables are written by Spark's file sink, which commits each micro-batch
  exactly once through its own log;
* running counts are streaming aggregations whose state lives in the state
  store; their complete results are written as numbered versions;
* per-key logic (re-send detection, duplicated rows per date) keeps one narrow
  row per key in tables numbered by micro-batch, so a replayed batch counts once;
* upserts append each batch's latest versions as a delta and resolve the
  current state on read (merge on read), so a write costs the batch, not the
  table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE, valid_date
from ledgerqc.operators.checks import LOW_VOLUME_RATIO, undated_rows
from ledgerqc.operators.dedupe import keep_latest
from ledgerqc.operators.duplicates import duplicate_summary, duplicates_per_date
from ledgerqc.operators.key_filter import probably_among, surely_not_among
from ledgerqc.session import setting
from ledgerqc.sources.footers import _FOOTER_SCHEMA, _read_footers
from ledgerqc.streaming.keys import fold_keys
from ledgerqc.streaming.sources import ANY_AGE, LOOKUP_TASKS, delivery_stream, with_arrival
from ledgerqc.streaming.tables import VERSION, committed_numbers, latest_version, write_version

log = logging.getLogger(__name__)


# Deliveries are small. By default a file counts as 4 MB at least, so that a task reads only a few of them.
_OPEN_COST = ("spark.sql.files.openCostInBytes", "256k")


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    with setting(spark, *LOOKUP_TASKS), setting(spark, *_OPEN_COST):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _sub(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


# Row tables -----------------------------------------------------------------


def run_incremental_load(spark: SparkSession, root: str, schema: T.StructType, table: str, checkpoint: str) -> None:
    """Appends the rows of every newly arrived file to the raw ledger table at ``table``, once."""
    rows = delivery_stream(spark, root, schema).drop(ROW_IN_FILE)
    _run(spark, rows.writeStream.format("parquet").option("path", table), checkpoint)


def run_ingest(
    spark: SparkSession, root: str, schema: T.StructType, ledger: str, quarantine: str, checkpoint: str
) -> None:
    """Routes rows of new files: validly dated ones to ``ledger``, the rest (with a reason) to ``quarantine``."""
    rows = delivery_stream(spark, root, schema).drop(ROW_IN_FILE)
    dated = rows.filter(valid_date(SOURCE_DATE).isNotNull())
    _run(spark, dated.writeStream.format("parquet").option("path", ledger), _sub(checkpoint, "ledger"))
    _run(spark, undated_rows(rows).writeStream.format("parquet").option("path", quarantine), _sub(checkpoint, "quarantine"))


def read_table(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows committed to a file-sink table so far (empty before the first commit)."""
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# Running counts -------------------------------------------------------------


def run_row_counts(spark: SparkSession, root: str, schema: T.StructType, out: str, checkpoint: str) -> None:
    """Keeps ``source_date, row_count`` current; each micro-batch writes the complete counts."""
    counts = delivery_stream(spark, root, schema).groupBy(SOURCE_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, out, batch_id)

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def run_low_volume_alerts(
    spark: SparkSession, root: str, schema: T.StructType, out: str, checkpoint: str, ratio: float = LOW_VOLUME_RATIO
) -> None:
    """Re-evaluates low-volume dates after every micro-batch; a filled-in date drops out."""
    counts = delivery_stream(spark, root, schema).groupBy(SOURCE_DATE).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        median = batch.agg(F.median("row_count").cast("double").alias("median_row_count"))
        flagged = batch.crossJoin(F.broadcast(median)).filter(
            F.col("row_count") < F.lit(ratio) * F.col("median_row_count")
        )
        write_version(flagged, out, batch_id)

    _run(spark, counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_latest(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The newest published version of a result table."""
    found = latest_version(spark, out)
    return found if found is not None else spark.createDataFrame([], schema)


# Per-key state: duplicated rows per date and headline figures ---------------


def run_duplicate_state(spark: SparkSession, root: str, schema: T.StructType, key: str, out: str, checkpoint: str) -> None:
    """Keeps duplicated rows per date and the headline totals current as files arrive.

    The state is one narrow row per key; each micro-batch is folded into it and
    publishes the figures per date, with the totals in a row without a date.
    """
    rows = delivery_stream(spark, root, schema).select(F.col(f"`{key}`").alias("k"), SOURCE_DATE)

    def publish(batch: DataFrame, batch_id: int) -> None:
        profile, totals = fold_keys(spark, _sub(out, "state"), batch, "k", batch_id)
        none = F.lit(0).cast("bigint")
        per_date = duplicates_per_date(batch, "k", profile, totals).select(
            SOURCE_DATE, F.col("duplicate_rows").alias("dup_rows"), none.alias("total_rows"), none.alias("unique_ids")
        )
        overall = duplicate_summary(batch, "k", profile).select(
            F.lit(None).cast("string").alias(SOURCE_DATE), none.alias("dup_rows"), "total_rows", "unique_ids"
        )
        write_version(per_date.unionByName(overall), out, batch_id)

    _run(spark, rows.writeStream.foreachBatch(publish), checkpoint)


def duplicates_per_date_now(spark: SparkSession, out: str) -> DataFrame:
    """``source_date, duplicate_rows`` from the newest duplicate state (dates with such rows)."""
    state = latest_version(spark, out)
    if state is None:
        return spark.createDataFrame([], "source_date string, duplicate_rows bigint")
    return (
        state.filter(F.col(SOURCE_DATE).isNotNull() & (F.col("dup_rows") > 0))
        .select(SOURCE_DATE, F.col("dup_rows").alias("duplicate_rows"))
        .orderBy(F.col("duplicate_rows").desc(), SOURCE_DATE)
    )


def duplicate_summary_now(spark: SparkSession, out: str) -> DataFrame:
    """``total_rows, unique_ids, duplicate_rows, duplicate_rate_pct, most_affected_date`` from the state."""
    state = latest_version(spark, out)
    if state is None:
        state = spark.createDataFrame([], "source_date string, dup_rows bigint, total_rows bigint, unique_ids bigint")
    totals = state.agg(
        F.coalesce(F.sum("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("unique_ids"), F.lit(0)).cast("bigint").alias("unique_ids"),
    )
    per_date = state.filter(F.col(SOURCE_DATE).isNotNull() & (F.col("dup_rows") > 0))
    top = per_date.agg(
        F.coalesce(
            F.min_by(F.col(SOURCE_DATE), F.struct(-F.col("dup_rows"), F.col(SOURCE_DATE))), F.lit("none")
        ).alias("most_affected_date")
    )
    dup = F.col("total_rows") - F.col("unique_ids")
    return totals.crossJoin(F.broadcast(top)).select(
        "total_rows",
        "unique_ids",
        dup.alias("duplicate_rows"),
        F.coalesce(F.try_divide(dup * F.lit(100.0), F.col("total_rows")), F.lit(0.0)).alias("duplicate_rate_pct"),
        "most_affected_date",
    )


# Per-key state: re-send alerts ---------------------------------------------

_ALERT_SCHEMA = "entry_id bigint, filename string, first_filename string, hours_since_first bigint"
_HOUR_US = 3_600_000_000


def run_resend_alerts(
    spark: SparkSession, root: str, schema: T.StructType, manifest: DataFrame, key: str, alerts: str, checkpoint: str
) -> None:
    """Adds an alert for every row whose key already arrived; seen keys survive restarts.

    Rows arrive with their file, then by position. The first arrival of each key
    is kept beside the alerts, in the part of the micro-batch that brought it, so
    a batch writes no more than its own keys. ``resend_alerts`` reads the alerts.
    """
    rows = with_arrival(delivery_stream(spark, root, schema), manifest).filter(F.col(f"`{key}`").isNotNull())
    arrived = F.unix_micros(F.col("delivered_at").cast("timestamp"))
    narrow = rows.select(F.col(f"`{key}`").alias("k"), FILENAME, ROW_IN_FILE, arrived.alias("arrived_us"))
    place = F.struct(F.col("arrived_us").isNull().alias("unlisted"), "arrived_us", FILENAME, ROW_IN_FILE)
    seen = _sub(alerts, "seen")

    def alert(batch: DataFrame, batch_id: int) -> None:
        keys = batch.groupBy("k").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("rows"))
        keys = keys.withColumn("known", F.lit(False))
        if any(n < batch_id for n in committed_numbers(spark, seen)):
            before = spark.read.parquet(seen).filter((F.col(VERSION) < batch_id) & ~F.col("known"))
            before = before.select("k", "first", F.lit(0).cast("bigint").alias("rows"), F.lit(True).alias("known"))
            keys = keys.unionByName(before).groupBy("k").agg(
                F.min_by("first", ~F.col("known")).alias("first"), F.sum("rows").alias("rows"), F.max("known").alias("known")
            ).filter(F.col("rows") > 0)
        write_version(keys, seen, batch_id)
        again = spark.read.parquet(f"{seen}/{VERSION}={batch_id}").filter(F.col("known") | (F.col("rows") > 1))
        is_first = (F.col(FILENAME) == F.col(f"first.{FILENAME}")) & (F.col(ROW_IN_FILE) == F.col(f"first.{ROW_IN_FILE}"))
        later = batch.join(again, on="k").filter(F.col("known") | ~is_first)
        hours = F.floor((F.col("arrived_us") - F.col("first.arrived_us")) / F.lit(_HOUR_US))
        found = later.select(
            F.col("k").alias("entry_id"), FILENAME, F.col(f"first.{FILENAME}").alias("first_filename"),
            hours.cast("bigint").alias("hours_since_first"),
        )
        write_version(found, _sub(alerts, "alerts"), batch_id)

    _run(spark, narrow.writeStream.foreachBatch(alert), checkpoint)


def resend_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """``entry_id, filename, first_filename, hours_since_first``: every alert so far."""
    try:
        return spark.read.parquet(_sub(alerts, "alerts")).drop(VERSION)
    except AnalysisException:
        return spark.createDataFrame([], _ALERT_SCHEMA)


# Upserts: merge on read ----------------------------------------------------


def run_upsert(
    spark: SparkSession, root: str, schema: T.StructType, key: str, table: str, checkpoint: str,
    null_keys: str = "collapse",
) -> None:
    """Applies each micro-batch as an upsert by ``key``: its latest versions become a new delta.

    The batch is reduced to one row per key (``keep_latest`` rules) and written
    as delta ``batch=<id>`` (a replay rewrites the same delta); ``current_state``
    resolves base and deltas with the same rules, so a late file for an old
    date never replaces a newer version.
    """
    rows = delivery_stream(spark, root, schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        keep_latest(batch, key, null_keys).write.mode("overwrite").parquet(_sub(table, f"deltas/batch={batch_id}"))

    _run(spark, rows.writeStream.foreachBatch(apply), checkpoint)


def current_state(spark: SparkSession, table: str, key: str, schema: T.StructType, null_keys: str = "collapse") -> DataFrame:
    """The current-state table: latest version of every key over base and deltas.

    Base and deltas hold each key once. Only the rows of the base whose keys came
    again are compared with the deltas; the others stay as they are.
    """
    bases = committed_numbers(spark, _sub(table, "base"))
    base = latest_version(spark, _sub(table, "base"))
    # A base is numbered by the last delta that it contains.
    newer = [n for n in committed_numbers(spark, _sub(table, "deltas"), "batch") if not bases or n > bases[-1]]
    if not newer:
        empty = T.StructType(list(schema.fields) + [
            T.StructField(FILENAME, T.StringType()), T.StructField(SOURCE_DATE, T.StringType()),
            T.StructField(ROW_IN_FILE, T.LongType()),
        ])
        return base if base is not None else spark.createDataFrame([], empty)
    deltas = spark.read.parquet(_sub(table, "deltas")).filter(F.col("batch").isin(newer)).drop("batch")
    if base is None:
        return deltas if len(newer) == 1 else keep_latest(deltas, key, null_keys)
    again = probably_among(base, deltas, key)
    return keep_latest(again.unionByName(deltas), key, null_keys).unionByName(surely_not_among(base, deltas, key))


def compact(spark: SparkSession, table: str, key: str, schema: T.StructType, null_keys: str = "collapse") -> None:
    """Folds all deltas into a new base version, so reads stop merging old deltas."""
    batches = committed_numbers(spark, _sub(table, "deltas"), "batch")
    if batches and batches[-1] not in committed_numbers(spark, _sub(table, "base")):
        write_version(current_state(spark, table, key, schema, null_keys), _sub(table, "base"), batches[-1])


# Schema drift on arrival ---------------------------------------------------

_DRIFT_SCHEMA = "filename string, expected array<string>, got array<string>, matches boolean"


def run_schema_drift_alerts(
    spark: SparkSession, root: str, manifest: DataFrame, alerts: str, checkpoint: str, path_col: str = "file_path"
) -> None:
    """Checks the column names of each arriving file (from its footer) against the first file to arrive.

    Files without rows are skipped. The baseline is kept as a one-row table
    next to the alerts and survives restarts.
    """
    from ledgerqc.functions.paths import relative_to_root

    paths = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFileAge", ANY_AGE)
        .load(root)
        .select("path")
    )
    arrivals = manifest.select(F.col(path_col).alias(FILENAME), "delivered_at")
    baseline_path = _sub(alerts, "baseline")
    out_path = _sub(alerts, "files")

    def check(batch: DataFrame, batch_id: int) -> None:
        footers = batch.mapInPandas(_read_footers, _FOOTER_SCHEMA)
        files = (
            footers.filter(F.col("rows") > 0)
            .select(relative_to_root(F.col("path"), root).alias(FILENAME), "columns")
            .join(arrivals, on=FILENAME, how="left")
        )
        base = latest_version(spark, baseline_path, before=batch_id + 1)
        if base is None:
            first = files.agg(F.min_by(F.struct(FILENAME, "columns"), F.struct("delivered_at", FILENAME)).alias("b"))
            first = first.filter(F.col("b").isNotNull()).select("b.*")
            if first.count() == 0:
                write_version(spark.createDataFrame([], _DRIFT_SCHEMA), out_path, batch_id)
                return
            write_version(first, baseline_path, batch_id)
            base = first
        b = base.select(F.col(FILENAME).alias("_base"), F.col("columns").alias("expected"))
        checked = files.crossJoin(F.broadcast(b)).filter(F.col(FILENAME) != F.col("_base")).select(
            FILENAME, "expected", F.col("columns").alias("got"), (F.col("columns") == F.col("expected")).alias("matches")
        )
        write_version(checked, out_path, batch_id)
        written = spark.read.parquet(f"{out_path}/v={batch_id}").filter(~F.col("matches"))
        for r in written.take(20):
            log.warning("schema drift on arrival: %s has %s, expected %s", r[FILENAME], r["got"], r["expected"])

    _run(spark, paths.writeStream.foreachBatch(check), checkpoint)


def drift_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Every checked file so far, across all micro-batches."""
    try:
        return spark.read.parquet(_sub(alerts, "files")).drop("v")
    except AnalysisException:
        return spark.createDataFrame([], _DRIFT_SCHEMA)
