"""What a quality run found, as a table with one row for each finding."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, SOURCE_DATE

log = logging.getLogger(__name__)

FINDINGS = "finding string, subject string, row_count bigint, median_row_count double"


def run_findings(
    drift: DataFrame, null_counts: Mapping[str, int], duplicates: Sequence[Mapping], low_volume: Sequence[Row]
) -> DataFrame:
    """``finding, subject, row_count, median_row_count``

    ``schema``: a file whose columns differ from the first file's. ``nulls``: a
    key column and its rows without a value. ``duplicates``: a delivery date and
    its rows of keys that occur more than once. ``low_volume``: a delivery date
    with unusually few rows, beside the median. All but the first are bounded by
    the number of dates and columns and come from the driver.
    """
    rows = [("nulls", column, n, None) for column, n in null_counts.items() if n]
    rows += [("duplicates", r[SOURCE_DATE], r["duplicate_rows"], None) for r in duplicates]
    rows += [("low_volume", r[SOURCE_DATE], r["row_count"], r["median_row_count"]) for r in low_volume]
    for finding, subject, n, median in rows:
        log.warning("%s: %r with %d rows%s", finding, subject, n, "" if median is None else f", median {median:g}")
    files = drift.select(
        F.lit("schema").alias("finding"), F.col(FILENAME).alias("subject"), F.lit(None).cast("bigint").alias("row_count"),
        F.lit(None).cast("double").alias("median_row_count"),
    )
    return files.unionByName(drift.sparkSession.createDataFrame(rows, FINDINGS))
