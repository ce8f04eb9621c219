"""Spark session settings the jobs are designed for, and shared output folders."""

from __future__ import annotations

import atexit
import contextlib
import uuid
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the plans rely on: the planner never broadcasts on a file-size
# estimate (compressed Parquet says little about rows in memory); AQE re-plans
# joins from measured shuffle sizes, so a side is broadcast only once it has
# proved small, and splits skewed join partitions; timestamps are written
# losslessly as microseconds.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-key streaming state lives in RocksDB on local disk, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints no DataFrame refers to any more are removed by Spark's cleaner.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerqc", master: str | None = None, **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (keys with dots given as a dict)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs put intermediate tables and state there, never on a machine-local
    disk; a missing setting is an error rather than a silent local default.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the checkpoint folder for one run's output."""
    return f"{checkpoint_root(spark)}/ledgerqc/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Sets ``name`` in the session for the time of a block, and what it was before afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once and cuts its lineage, for results several branches reuse.

    Uses ``checkpoint()`` into the context's checkpoint folder, which survives
    the loss of executors and keeps the data's partitioning; when the context
    has no checkpoint folder, the rows are written as a Parquet table under
    ``spark.checkpoint.dir`` and read back.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        # Cached first: writing a checkpoint re-reads its input, which then
        # comes from the cache instead of being computed a second time.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return cached.checkpoint(eager=True)
        finally:
            cached.unpersist()
    path = scratch_path(spark, "stage")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Spark and a Python worker both hold a batch of rows while the worker is at it, by default up to 10,000 rows.
_BATCH_SIZE = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a Parquet table under the checkpoint folder and reads it back.

    For intermediate rows that several branches read or that are costly to
    compute: the table is compressed, survives lost executors, and goes when
    the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with setting(spark, *_BATCH_SIZE):
        df.write.parquet(path)
    atexit.register(_remove_stage, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _remove_stage(spark: SparkSession, path: str) -> None:
    """Deletes a table that ``stage`` wrote in this run, if Spark is still there."""
    with contextlib.suppress(Exception):
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``most_rows`` rows, else unchanged.

    For narrow tables that are cheap to count, such as staged ones; a larger
    table is joined by shuffle.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df
