"""The JSON duplicate report.

The report is one row of the duplicate-report DataFrame. Its size is bounded by
the number of distinct group sizes, the number of delivery dates and the number
of columns, never by the number of rows, so it is safe to bring to the driver.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

REPORT_FILE = "duplicate_analysis.json"

# Report fields rounded in the file, with their number of decimals.
ROUNDED_FIELDS = {"duplicate_rate_pct": 2, "average_lag_days": 1}


def _plain(value: Any) -> Any:
    if isinstance(value, Row):
        return {k: _plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {str(k): _plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_plain(v) for v in value]
    return value


def report_dict(report: DataFrame | Row | dict) -> dict:
    """The report as a plain dict in field order, with the two ratios rounded.

    Rounding is Python's ``round``: half to even on the binary value, so 0.25
    gives 0.2 and 0.35 gives 0.3 at one decimal.
    """
    if isinstance(report, DataFrame):
        rows = report.take(2)
        if len(rows) != 1:
            raise ValueError(f"a report has exactly one row, got {len(rows)}")
        report = rows[0]
    body = _plain(report) if isinstance(report, Row) else dict(report)
    for field, digits in ROUNDED_FIELDS.items():
        if body.get(field) is not None:
            body[field] = round(float(body[field]), digits)
    lags = body.get("lag_distribution")
    if isinstance(lags, dict):
        # Maps lose their order on the way to Python: most frequent first, then smaller lag.
        body["lag_distribution"] = dict(sorted(lags.items(), key=lambda kv: (-kv[1], int(kv[0]))))
    return body


def write_report(report: DataFrame | Row | dict, output_dir: str) -> str:
    """Creates ``output_dir`` if needed and overwrites ``duplicate_analysis.json`` in it."""
    body = report_dict(report)
    return write_json(json.dumps(body, indent=2, default=str), output_dir, REPORT_FILE)


def write_json(text: str, output_dir: str, name: str) -> str:
    """Writes ``text`` as ``name`` in ``output_dir`` (created if missing); returns the path.

    The file goes through Spark's own file systems, so it lands in the same
    store as tables written to that folder, whatever the path's scheme.
    """
    spark = SparkSession.active()
    path = f"{output_dir.rstrip('/')}/{name}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()
    return path
