"""Schema drift between delivered files, judged from footers before any rows are read.

The baseline is the first file when paths are ordered by their '/'-separated
parts. Name drift compares ordered column names (types ignored, case
significant); type drift compares the set of columns and their types, which is
what breaks a combined read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, path_sort_key


def baseline_file(footers: DataFrame) -> DataFrame:
    """One row (none without files): the first file's ``filename, folder, columns, types``."""
    cols = [c for c in ("folder", "columns", "types") if c in footers.columns]
    first = F.min_by(F.struct(FILENAME, *cols), path_sort_key(FILENAME)).alias("b")
    return footers.agg(first).filter(F.col("b").isNotNull()).select("b.*")


def schema_drift(footers: DataFrame) -> DataFrame:
    """Per file other than the baseline: ``filename, folder, baseline_folder, expected, got, matches``.

    The baseline is a single row, so the comparison is a broadcast of one row
    against the file list.
    """
    base = baseline_file(footers).select(
        F.col(FILENAME).alias("_base_file"),
        F.col("folder").alias("baseline_folder"),
        F.col("columns").alias("expected"),
    )
    return (
        footers.crossJoin(F.broadcast(base))
        .filter(F.col(FILENAME) != F.col("_base_file"))
        .select(
            FILENAME,
            "folder",
            "baseline_folder",
            "expected",
            F.col("columns").alias("got"),
            (F.col("columns") == F.col("expected")).alias("matches"),
        )
    )


def schema_type_drift(footers: DataFrame) -> DataFrame:
    """Per file and column present in only one of file and baseline, or typed differently.

    ``filename, column_name, expected_type, got_type``; an absent side is NULL.
    Column order is ignored.
    """
    base = baseline_file(footers)
    base_cols = base.select(
        F.col(FILENAME).alias("_base_file"),
        F.inline(F.arrays_zip("columns", "types")),
    ).select("_base_file", F.col("columns").alias("column_name"), F.col("types").alias("expected_type"))
    others = footers.join(F.broadcast(base.select(F.col(FILENAME).alias("_base_file"))), how="cross").filter(
        F.col(FILENAME) != F.col("_base_file")
    )
    got = others.select(FILENAME, F.inline(F.arrays_zip("columns", "types"))).select(
        FILENAME, F.col("columns").alias("column_name"), F.col("types").alias("got_type")
    )
    expected = others.select(FILENAME).crossJoin(F.broadcast(base_cols.drop("_base_file")))
    both = expected.join(got, on=[FILENAME, "column_name"], how="full_outer")
    differs = (
        F.col("expected_type").isNull()
        | F.col("got_type").isNull()
        | (F.col("expected_type") != F.col("got_type"))
    )
    return both.filter(differs).select(FILENAME, "column_name", "expected_type", "got_type")
