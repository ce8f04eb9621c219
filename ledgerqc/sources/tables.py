"""The ledger as a flat table that names each row's delivery file in a column.

Some systems keep deliveries in one table rather than a folder tree, with a
column holding the root-relative path of the file each row arrived in. This
reads such a table as the same ledger the tree loader gives: the path column
becomes ``filename``, ``source_date`` is taken from it, and the row's position
in the table stands in for its position in the delivered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE
from ledgerqc.sources.tree import _check_reserved, payload_then_tags, with_source_date


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_position() -> F.Column:
    """Orderable position of each row in its table: part file, then row, from the scan's metadata.

    Parts are taken to be named in write order. Must be used on a DataFrame
    straight from ``spark.read``.
    """
    return F.struct(F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("row"))


def ledger_from_table(
    spark: SparkSession, path: str, path_col: str = "file_path", with_position: bool = True
) -> DataFrame:
    """Reads a delivery table at ``path`` as a ledger (payload, filename, source_date, row_in_file)."""
    raw = spark.read.parquet(path)
    if path_col not in raw.columns:
        raise ValueError(f"column {path_col!r} not found; columns: {sorted(raw.columns)}")
    payload = [c for c in raw.columns if c != path_col]
    _check_reserved(payload)
    cols = [F.col(f"`{c}`") for c in payload] + [F.col(f"`{path_col}`").alias(FILENAME)]
    if with_position:
        cols.append(table_position().alias(ROW_IN_FILE))
    return payload_then_tags(with_source_date(raw.select(*cols)))


def ledger_entries(spark: SparkSession, tables_dir: str, with_position: bool = True) -> DataFrame:
    """The ``ledger_entries`` table of ``tables_dir`` as a ledger.

    Jobs that never order rows inside a file pass ``with_position=False`` so
    the scan reads only the columns they use.
    """
    return ledger_from_table(spark, f"{tables_dir.rstrip('/')}/ledger_entries.parquet", with_position=with_position)
