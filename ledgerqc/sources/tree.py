"""The ledger as a folder tree of Parquet deliveries.

Every ``*.parquet`` file at any depth under a root is one delivery; all of them
together are read as one unordered bag of rows. Each row is tagged with the
root-relative path of its file (``filename``), the first ``YYYY-MM-DD`` in that
path (``source_date``) and its position in the file (``row_in_file``).
"""

from __future__ import annotations

import logging
import re
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException as SparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerqc.functions.paths import (
    FILENAME,
    ROW_IN_FILE,
    SOURCE_DATE,
    date_text_from_path,
    decoded_path,
    relative_to_root,
)
from ledgerqc.sources.footers import file_types

log = logging.getLogger(__name__)

_RESERVED = (FILENAME, SOURCE_DATE, ROW_IN_FILE)
#: Integer types from narrow to wide, with their decimal digits.
_INTEGERS = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 20}


def _check_reserved(columns: list[str]) -> None:
    clash = [c for c in _RESERVED if c in columns]
    if clash:
        raise ValueError(
            f"input already has column(s) {clash}; the loader adds them itself "
            "(is this an exported ledger?)"
        )


def scan_tree(spark: SparkSession, root: str, with_position: bool = True) -> DataFrame:
    """All Parquet files under ``root``, at any depth, with ``filename`` and ``row_in_file``.

    Files and folders whose names start with ``_`` or ``.`` are skipped, as Spark's
    file sources do. A column that only some files have is NULL in the others,
    and one whose type differs between files gets a type that holds them all;
    the schema checks report such drift.
    """
    reader = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    )
    try:
        parts = _all_columns(spark, reader, root)
    except AnalysisException as exc:
        raise FileNotFoundError(f"no readable Parquet files under {root!r}") from exc
    schema = reduce(common_type, (part.schema for part in parts))
    _check_reserved(schema.names)
    # _metadata is projected right after the scan: it does not survive views.
    cols = [
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if len(parts) > 1 else F.col(f"`{f.name}`") for f in schema],
        relative_to_root(decoded_path(F.col("_metadata.file_path")), root).alias(FILENAME),
    ]
    if with_position:
        cols.append(F.col("_metadata.row_index").alias(ROW_IN_FILE))
    return reduce(DataFrame.unionAll, (part.select(*cols) for part in parts))


def _all_columns(spark: SparkSession, reader: DataFrameReader, root: str) -> list[DataFrame]:
    """The files' rows with the columns of all files; files whose types don't fit together are in different parts."""
    reader = reader.option("mergeSchema", "true")
    try:
        return [reader.parquet(root)]
    except (SparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
        log.warning("columns of different types in %s are widened: %s", root, str(exc)[:200])
    groups = [[re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in paths] for paths in file_types(spark, root)]
    own = [reader.parquet(*paths).schema for paths in groups]
    schema = reduce(common_type, own)
    return [reader.schema(_shaped(schema, part)).parquet(*paths) for paths, part in zip(groups, own, strict=True)]


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds values of both, text if no other does; structs get the fields of both.

    Whole numbers and decimals beside floating-point numbers become doubles.
    """
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        others = {f.name.lower(): f for f in b}
        fields = [
            T.StructField(f.name, common_type(f.dataType, other.dataType) if (other := others.pop(f.name.lower(), None)) else f.dataType)
            for f in a
        ]
        return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in others.values()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(common_type(a.elementType, b.elementType))
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        return T.MapType(common_type(a.keyType, b.keyType), common_type(a.valueType, b.valueType))
    if a in _INTEGERS and b in _INTEGERS:
        return max(a, b, key=_INTEGERS.get)
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        if isinstance(a, T.FractionalType) and not isinstance(a, T.DecimalType) or isinstance(b, (T.FloatType, T.DoubleType)):
            return T.DoubleType()
        sizes = [(t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (_INTEGERS[t], 0) for t in (a, b)]
        whole, scale = (max(x) for x in zip(*sizes, strict=True))
        return T.DecimalType(whole + scale, scale) if whole + scale <= 38 else T.StringType()
    times = [T.DateType(), T.TimestampNTZType(), T.TimestampType()]
    if a in times and b in times:
        return max(a, b, key=times.index)
    return T.StringType()


def _shaped(whole: T.DataType, own: T.DataType) -> T.DataType:
    """``own`` with the struct fields that only ``whole`` has, so that it can be cast to ``whole``."""
    if isinstance(whole, T.StructType) and isinstance(own, T.StructType):
        fields = {f.name.lower(): f.dataType for f in own}
        return T.StructType([T.StructField(f.name, _shaped(f.dataType, fields.get(f.name.lower(), f.dataType))) for f in whole])
    if isinstance(whole, T.ArrayType) and isinstance(own, T.ArrayType):
        return T.ArrayType(_shaped(whole.elementType, own.elementType))
    if isinstance(whole, T.MapType) and isinstance(own, T.MapType):
        return T.MapType(_shaped(whole.keyType, own.keyType), _shaped(whole.valueType, own.valueType))
    return own


def with_source_date(df: DataFrame, filename: str = FILENAME) -> DataFrame:
    """Adds ``source_date``: the first ``dddd-dd-dd`` text in ``filename``, ``''`` if none."""
    return df.withColumn(SOURCE_DATE, date_text_from_path(filename))


def payload_then_tags(df: DataFrame) -> DataFrame:
    """Column order of a ledger: payload columns, then filename, source_date, row_in_file."""
    tail = [c for c in _RESERVED if c in df.columns]
    head = [c for c in df.columns if c not in tail]
    return df.select(*[F.col(f"`{c}`") for c in head + tail])


def load_ledger(
    spark: SparkSession, root: str, view_name: str | None = "ledger_raw", with_position: bool = True
) -> DataFrame:
    """Reads the delivery tree as the ledger and publishes it as a replaceable temp view.

    The view (and the returned DataFrame) stays lazy; nothing is read until an
    action runs. Pass ``view_name=None`` to skip publishing, and
    ``with_position=False`` when no step orders rows inside a file.
    """
    ledger = payload_then_tags(with_source_date(scan_tree(spark, root, with_position)))
    if view_name:
        ledger.createOrReplaceTempView(view_name)
    return ledger


def without_position(df: DataFrame) -> DataFrame:
    """The ledger columns a user sees: everything but ``row_in_file``."""
    return df.drop(ROW_IN_FILE) if ROW_IN_FILE in df.columns else df
