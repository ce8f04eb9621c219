"""End-to-end jobs: duplicate detection and removal, the analysis-only job, the full run.

The full run reads the tree's key and path columns twice (the per-key profile
and the per-date totals) and all columns twice (the copy comparison, which
shuffles once, and the export); the volume and NULL checks then read only the
columns they need back from the export, or ride on the export itself.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerqc.functions.paths import SOURCE_DATE
from ledgerqc.operators import checks, dedupe, duplicates, schema
from ledgerqc.operators.keys import DEFAULT_KEY, resolve_unique_key
from ledgerqc.plans.findings import run_findings
from ledgerqc.plans.report import duplicate_report
from ledgerqc.session import materialize
from ledgerqc.sinks.parquet import content_metrics, export_with_metrics, paths_overlap, same_content
from ledgerqc.sinks.report import REPORT_FILE, report_dict, write_report
from ledgerqc.sources.footers import file_footers
from ledgerqc.sources.tree import load_ledger

log = logging.getLogger(__name__)

EXPORT_NAME = "ledger_combined.parquet"
FINDINGS_NAME = "findings.parquet"
MISMATCHES_NAME = "schema_mismatches.parquet"


def detect_duplicates(
    ledger: DataFrame, key: str, profile: DataFrame | None = None, totals: DataFrame | None = None
) -> DataFrame:
    """One row: ``total_rows, unique_ids, duplicate_rows, duplicate_rate_pct, most_affected_date``."""
    profile = profile if profile is not None else duplicates.key_profile(ledger, key)
    summary = duplicates.duplicate_summary(ledger, key, profile)
    per_date = duplicates.duplicates_per_date(ledger, key, profile, totals)
    top = duplicates.most_affected_date(ledger, key, per_date).withColumnRenamed(SOURCE_DATE, "most_affected_date")
    return summary.crossJoin(F.broadcast(top))


def handle_duplicates(
    ledger: DataFrame,
    key: str = DEFAULT_KEY,
    remove: bool = False,
    null_keys: str = "collapse",
    profile: DataFrame | None = None,
    totals: DataFrame | None = None,
    view_name: str | None = "ledger_working",
    report: dict | None = None,
) -> tuple[DataFrame, dict]:
    """Logs the duplicate findings and returns the working ledger with them.

    Without removal the working ledger is the input unchanged; with it, the
    latest delivery of each key (``keep_latest``). The working ledger is
    published as a temp view for later steps. A duplicate report already
    computed for the same ledger (as a dict) supplies the findings directly.
    """
    key = resolve_unique_key(ledger, key)
    if report is not None:
        per_date = [(r[SOURCE_DATE], r["duplicate_rows"]) for r in report["duplicates_per_date"]]
        findings = {f: report[f] for f in ("total_rows", "unique_ids", "duplicate_rows", "duplicate_rate_pct")}
        findings["most_affected_date"] = per_date[0][0] if per_date else "none"
    else:
        profile = profile if profile is not None else duplicates.key_profile(ledger, key)
        totals = totals if totals is not None else duplicates.date_totals(ledger, key)
        findings = detect_duplicates(ledger, key, profile, totals).first().asDict()
        per_date = None
    if per_date is None and findings["most_affected_date"] != "none":
        rows = duplicates.duplicates_per_date(ledger, key, profile, totals).collect()
        per_date = [(r[SOURCE_DATE], r["duplicate_rows"]) for r in rows]
    log.info("keys in %r: %s", key, findings)
    for date, rows in per_date or ():
        log.info("delivered on %s: %d rows of repeated keys", date or "no date", rows)
    working = dedupe.keep_latest(ledger, key, null_keys) if remove else ledger
    if view_name:
        working.createOrReplaceTempView(view_name)
    findings["key"] = key
    return working, findings


def analysis_job(
    ledger: DataFrame, output_dir: str, key: str = DEFAULT_KEY, compare_payloads: bool = True
) -> DataFrame:
    """The analysis-only job: writes ``duplicate_analysis.json`` for ``ledger``.

    Returns the report as a one-row DataFrame of the computed (unrounded)
    values, so callers need not compute it again. Read-only: the input is
    never modified.
    """
    key = resolve_unique_key(ledger, key)
    report_df = duplicate_report(ledger, key, compare_payloads)
    row = report_df.first()
    log.info("wrote %s", write_report(row, output_dir))
    return ledger.sparkSession.createDataFrame([row], report_df.schema)


def run_pipeline(
    spark: SparkSession,
    ledger_root: str,
    output_dir: str,
    key: str = DEFAULT_KEY,
    remove: bool = False,
    export_name: str = EXPORT_NAME,
    mandatory: tuple[str, ...] = checks.MANDATORY_COLUMNS,
) -> dict:
    """The default run over a delivery tree; findings are saved and never stop it.

    Steps: schema check from footers, load, duplicate report on the raw rows,
    duplicate detection (and removal when ``remove``), export of the working
    rows with NULL counts taken during the write, volume checks on the exported
    rows, and a comparison of these with the rows that were written. The folder
    then holds ``duplicate_analysis.json``, the export, the files whose columns
    differ (``schema_mismatches.parquet``) and all findings with their figures
    (``findings.parquet``). Returns the run's figures as a dict.
    """
    names = (export_name, MISMATCHES_NAME, FINDINGS_NAME, REPORT_FILE)
    export_path, drift_path, findings_path, report_path = (f"{output_dir.rstrip('/')}/{name}" for name in names)
    for path in (export_path, drift_path, findings_path, report_path):
        if paths_overlap(path, ledger_root):
            raise ValueError(f"output {path!r} overlaps the input root {ledger_root!r}")

    # One small row per file, read once for both the count and the examples.
    footers = materialize(file_footers(spark, ledger_root))
    schema.schema_drift(footers).filter(~F.col("matches")).write.mode("overwrite").parquet(drift_path)
    drift = spark.read.parquet(drift_path)
    drift_files = drift.count()

    ledger = load_ledger(spark, ledger_root)
    key = resolve_unique_key(ledger, key)
    # The two narrow aggregates every statistic of the run shares, each computed once.
    profile = materialize(duplicates.key_profile(ledger, key))
    per_day = materialize(duplicates.date_totals(ledger, key))
    totals = per_day.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("t"), F.count(F.lit(1)).alias("d")).first()

    report = duplicate_report(ledger, key, profile=profile, totals=per_day).first()
    write_report(report, output_dir)
    body = report_dict(report)

    working, findings = handle_duplicates(ledger, key, remove, profile=profile, totals=per_day, report=body)
    present = [c for c in mandatory if c in working.columns]
    if not present:
        log.warning("the ledger has none of the columns %s", ", ".join(mandatory))
    metrics = {f"nulls_{c}": F.count_if(F.col(f"`{c}`").isNull()) for c in present}
    written = export_with_metrics(working, export_path, ledger_root, metrics=metrics | content_metrics(working))
    null_counts = {c: int(written[f"nulls_{c}"]) for c in present}

    exported = spark.read.parquet(export_path)
    per_date = checks.row_counts_by_date(exported)
    low = checks.low_volume_dates(exported, counts=per_date).collect()
    run_findings(drift, null_counts, body["duplicates_per_date"], low).coalesce(1).write.mode("overwrite").parquet(findings_path)

    result = {
        "key": key,
        "total_rows": int(body["total_rows"]),
        "date_folders": int(totals["d"]),
        "drift_files": int(drift_files),
        "duplicate_rows": int(body["duplicate_rows"]),
        "null_counts": null_counts,
        "low_volume_dates": sorted(r[SOURCE_DATE] for r in low),
        "exported_rows": int(written["rows"]),
        "export_path": export_path,
        "export_complete": same_content(exported, written),
        "findings_path": findings_path,
        "most_affected_date": findings["most_affected_date"],
    }
    if remove:
        result["kept_rows"] = int(written["rows"])
        result["removed_rows"] = result["total_rows"] - result["kept_rows"]
    log.info("figures: %s", result)
    return result


RUN_SCHEMA = T.StructType(
    [
        T.StructField("total_rows", T.LongType()),
        T.StructField("date_folders", T.LongType()),
        T.StructField("drift_files", T.LongType()),
        T.StructField("entry_id_nulls", T.LongType()),
        T.StructField("duplicate_rows", T.LongType()),
        T.StructField("low_volume_dates", T.ArrayType(T.StringType())),
        T.StructField("exported_rows", T.LongType()),
    ]
)

REMOVAL_RUN_SCHEMA = T.StructType(
    [
        T.StructField("total_rows", T.LongType()),
        T.StructField("kept_rows", T.LongType()),
        T.StructField("removed_rows", T.LongType()),
        T.StructField("entry_id_nulls", T.LongType()),
        T.StructField("low_volume_dates", T.ArrayType(T.StringType())),
        T.StructField("exported_rows", T.LongType()),
    ]
)


def run_summary(spark: SparkSession, result: dict, null_column: str = "entry_id") -> DataFrame:
    """The figures of a run as a one-row DataFrame (removal runs have their own columns)."""
    nulls = result["null_counts"].get(null_column)
    if "kept_rows" in result:
        row = (result["total_rows"], result["kept_rows"], result["removed_rows"], nulls,
               result["low_volume_dates"], result["exported_rows"])
        return spark.createDataFrame([row], REMOVAL_RUN_SCHEMA)
    row = (result["total_rows"], result["date_folders"], result["drift_files"], nulls,
           result["duplicate_rows"], result["low_volume_dates"], result["exported_rows"])
    return spark.createDataFrame([row], RUN_SCHEMA)
