"""The ledger as it stood at past moments, told from when each delivery file arrived.

At any moment the current version of an entry is the latest one (by valid date,
then filename, then position) among the files that had arrived. Files that the
manifest doesn't list count as having always been there.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerqc.functions.compare import changed_columns
from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE, valid_date
from ledgerqc.operators.copies import payload_fields
from ledgerqc.operators.dedupe import keep_latest
from ledgerqc.session import broadcast_if_small, stage

_ALWAYS = "0001-01-01 00:00:00"
_WAS = "was__"


def _with_arrival(rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Adds ``arrived``, the time at which the row's file was delivered."""
    arrivals = manifest.select(F.col("file_path").alias(FILENAME), F.col("delivered_at").cast("timestamp_ntz").alias("arrived"))
    return rows.join(broadcast_if_small(arrivals), FILENAME, "left").withColumn(
        "arrived", F.coalesce("arrived", F.lit(_ALWAYS).cast("timestamp_ntz"))
    )


def restated_months(ledger: DataFrame, manifest: DataFrame, key: str = "entry_id") -> DataFrame:
    """``month, account_id, closed_total, current_total, difference`` where a month's total changed after its end.

    A total is the sum of credits less debits posted to the account in that
    month. ``closed_total`` is taken from the ledger at the first moment of the
    next month, ``current_total`` from all files. NULL amounts and other
    directions add nothing. Rows without a key all count.

    A version is current from its arrival until a later version arrives. An
    entry version belongs to one month and so is judged at one moment only: all
    months come from a single pass, whatever their number. Within a file only
    the last row of a key can be current, so repeats collapse before the shuffle.
    """
    signed = F.when(F.col("direction") == "C", F.col("amount")).when(F.col("direction") == "D", -F.col("amount"))
    rows = ledger.select(
        F.col(key).alias("key"), FILENAME, ROW_IN_FILE,
        F.struct("account_id", F.trunc(F.col("posted_at").cast("date"), "month").alias("month"), signed.alias("signed")).alias("entry"),
    )
    last = rows.filter("key IS NOT NULL").groupBy("key", FILENAME).agg(F.max_by("entry", ROW_IN_FILE).alias("entry"))
    date = valid_date(F.regexp_extract(FILENAME, r"(\d{4}-\d{2}-\d{2})", 1))
    newer = Window.partitionBy("key").orderBy(date.desc_nulls_last(), F.col(FILENAME).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    versions = _with_arrival(last, manifest).select("entry.*", "arrived", F.min("arrived").over(newer).alias("replaced"))
    unnamed = _with_arrival(rows.filter("key IS NULL"), manifest).select(
        "entry.*", "arrived", F.lit(None).cast("timestamp_ntz").alias("replaced")
    )
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    at_end = (F.col("arrived") < month_end) & (F.col("replaced").isNull() | (F.col("replaced") >= month_end))

    def total(counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col("signed"))), F.lit(0)).cast("decimal(28,2)")

    totals = versions.unionByName(unnamed).filter("month IS NOT NULL").groupBy("month", "account_id").agg(
        total(at_end).alias("closed_total"), total(F.col("replaced").isNull()).alias("current_total")
    )
    difference = (F.col("current_total") - F.col("closed_total")).cast("decimal(28,2)")
    return totals.filter("closed_total <> current_total").withColumn("difference", difference)


def export_at(ledger: DataFrame, manifest: DataFrame, moment: datetime | str, key: str = "entry_id") -> DataFrame:
    """The ledger's latest version of each entry at a past moment, without the delivery tags but ``filename``."""
    arrived = _with_arrival(ledger.filter(F.col(key).isNotNull()), manifest).filter(F.col("arrived") < _moment(moment))
    return keep_latest(arrived, key).select(*_export_columns(ledger))


def _moment(moment: datetime | str) -> Column:
    return F.lit(str(moment)).cast("timestamp_ntz")


def _export_columns(ledger: DataFrame) -> list[str]:
    return [f"`{c}`" for c in ledger.columns if c not in (FILENAME, SOURCE_DATE, ROW_IN_FILE)] + [FILENAME]


def export_changes(ledger: DataFrame, manifest: DataFrame, since: datetime | str, key: str = "entry_id") -> DataFrame:
    """What changed in the export of latest versions since a moment: one row for each new or different entry.

    All columns of the entry's present version, then ``change`` (``insert`` or
    ``update``) and ``changed_columns``. Entries sent again unchanged give no
    row; where a version came from doesn't count as a change.

    A narrow pass finds the place of each entry's version then and now. Whole
    rows are read only for entries whose place differs.
    """
    place = F.struct(valid_date(SOURCE_DATE).alias("date"), F.col(FILENAME).alias("file"), F.col(ROW_IN_FILE).alias("row"))
    narrow = _with_arrival(ledger.filter(F.col(key).isNotNull()).select(key, FILENAME, SOURCE_DATE, ROW_IN_FILE), manifest)
    places = stage(
        narrow.groupBy(key)
        .agg(F.max(place).alias("now"), F.max(F.when(F.col("arrived") < _moment(since), place)).alias("then"))
        .filter("then IS NULL OR then <> now"),
        "moved-entries",
    )
    fields = payload_fields(ledger, key)

    def version(which: str) -> DataFrame:
        at = places.filter(F.col(which).isNotNull()).select(
            key, F.col(f"{which}.file").alias("_file"), F.col(f"{which}.row").alias("_row")
        )
        rows = ledger.join(broadcast_if_small(at), key)
        return rows.filter((F.col(FILENAME) == F.col("_file")) & (F.col(ROW_IN_FILE) == F.col("_row")))

    now = version("now").select(*_export_columns(ledger))
    then = version("then").select(
        F.col(key), F.lit(True).alias("_known"), *(F.col(f"`{f.name}`").alias(f"{_WAS}{f.name}") for f in fields)
    )
    known = F.col("_known").isNotNull()
    changed = F.when(known, changed_columns(fields, "", _WAS)).otherwise(F.array().cast("array<string>"))
    return (
        now.join(then, key, "left")
        .withColumn("change", F.when(known, "update").otherwise("insert"))
        .withColumn("changed_columns", changed)
        .filter((F.col("change") == "insert") | (F.size("changed_columns") > 0))
        .select(*now.columns, "change", "changed_columns")
    )


def apply_changes(export: DataFrame, changes: DataFrame, key: str = "entry_id") -> DataFrame:
    """The earlier export with the changes upserted."""
    return export.join(changes.select(key), key, "left_anti").select(*export.columns).unionByName(changes.select(*export.columns))
