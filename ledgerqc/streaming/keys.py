"""What is known of each key and delivery date, kept from one micro-batch to the next.

Both tables are narrow: one row per key (how often and when it was delivered)
and one row per date. Deliveries are added to them by sums, minima and maxima,
so late files and keys that repeat much later need no rows of earlier files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerqc.functions.paths import SOURCE_DATE
from ledgerqc.operators.duplicates import date_totals, key_profile, merge_date_totals, merge_key_profiles
from ledgerqc.streaming.tables import VERSION, latest_version, write_version


def fold_keys(spark: SparkSession, state: str, batch: DataFrame, key: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Adds a micro-batch to the key profile and the date totals under ``state``; returns both as they are then."""
    folded = []
    # Kept for both tables, so that the delivered files are read once.
    rows = batch.select(F.col(f"`{key}`"), SOURCE_DATE).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, of_rows, merge in (("keys", key_profile, merge_key_profiles), ("dates", date_totals, merge_date_totals)):
            path = f"{state.rstrip('/')}/{name}"
            before, new = latest_version(spark, path, before=batch_id), of_rows(rows, key)
            write_version(new if before is None else merge(before.unionByName(new), key), path, batch_id)
            folded.append(spark.read.parquet(f"{path}/{VERSION}={batch_id}"))
    finally:
        rows.unpersist()
    return folded[0], folded[1]
