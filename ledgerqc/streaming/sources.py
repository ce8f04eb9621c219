"""Delivery files as a stream: every new ``*.parquet`` under a landing root is read once.

The file source keeps a log of the files it has taken in its checkpoint, so a
stopped job resumes where it left off and no file is read twice. Rows carry
the same tags as in batch loads: ``filename``, ``source_date``, ``row_in_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerqc.functions.paths import (
    FILENAME,
    ROW_IN_FILE,
    SOURCE_DATE,
    date_text_from_path,
    decoded_path,
    relative_to_root,
)
from ledgerqc.session import setting


# Copied files keep old modification times, so a stream must not pass over files for their age.
ANY_AGE = "36500d"
# Folders are listed, and a micro-batch's files looked up again, by default in a task for each.
LOOKUP_TASKS = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "64")


def delivery_stream(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame of the rows of new delivery files under ``root``.

    ``schema`` is the payload schema of the deliveries (a stream cannot infer
    it); files are taken oldest first, whatever their age, ``max_files_per_trigger`` at a time.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    with setting(spark, *LOOKUP_TASKS):
        raw = reader.parquet(root)
    rel = relative_to_root(decoded_path(F.col("_metadata.file_path")), root)
    return raw.select(
        *[F.col(f"`{c}`") for c in raw.columns],
        rel.alias(FILENAME),
        date_text_from_path(rel).alias(SOURCE_DATE),
        F.col("_metadata.row_index").alias(ROW_IN_FILE),
    )


def with_arrival(stream: DataFrame, manifest: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Adds ``delivered_at`` of each row's file from the delivery manifest (NULL if unlisted).

    A stream-static join against one row per file.
    """
    files = manifest.select(F.col(path_col).alias(FILENAME), F.col("delivered_at"))
    return stream.join(files, on=FILENAME, how="left")
