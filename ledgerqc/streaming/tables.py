"""Small result tables kept as numbered versions, readable while a new one is written.

A streaming job writes the complete result of micro-batch ``n`` as version
``v=n`` of its table. Replaying a batch rewrites the same version, so results
stay exactly-once; readers take the newest version and never see a half
state. Only results bounded by dates or files are kept this way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION = "v"


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Writes ``df`` as version ``version`` of the table at ``path``, replacing a replayed one."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{VERSION}={version}")


def committed_numbers(spark: SparkSession, path: str, name: str = VERSION) -> list[int]:
    """Numbers n of the folders ``<name>=n`` under ``path`` whose write is complete, in order; empty tables count."""
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    entries = [e.getPath() for e in files.listStatus(folder)]
    return sorted(
        int(p.getName().removeprefix(f"{name}="))
        for p in entries
        if p.getName().startswith(f"{name}=") and files.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))
    )


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest version of the table (older than ``before`` if given), or None if there is none."""
    numbers = [n for n in committed_numbers(spark, path) if before is None or n < before]
    return spark.read.parquet(f"{path.rstrip('/')}/{VERSION}={numbers[-1]}") if numbers else None
