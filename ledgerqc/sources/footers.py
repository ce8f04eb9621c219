"""Per-file schemas read from Parquet footers, without loading any rows.

Spark lists the files (the ``binaryFile`` source with only ``path`` selected
never opens them), and each executor reads the footers of its share of the
paths with PyArrow. Nothing but one small row per file reaches the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, parent_folder, relative_to_root

_FOOTER_SCHEMA = "path string, columns array<string>, types array<string>, rows bigint"

# The footer reader runs on executors, which need not have this package
# installed: its functions travel to them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arrow_type_name(t) -> str:
    """SQL type name Spark gives an Arrow type when it reads the file on its own."""
    import pyarrow as pa
    import pyarrow.types as pt

    if pt.is_boolean(t):
        return "boolean"
    if pt.is_int8(t):
        return "tinyint"
    if pt.is_int16(t) or pt.is_uint8(t):
        return "smallint"
    if pt.is_int32(t) or pt.is_uint16(t):
        return "int"
    if pt.is_int64(t) or pt.is_uint32(t):
        return "bigint"
    if pt.is_uint64(t):
        return "decimal(20,0)"
    if pt.is_float16(t) or pt.is_float32(t):
        return "float"
    if pt.is_float64(t):
        return "double"
    if pt.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pt.is_string(t) or pt.is_large_string(t) or getattr(pt, "is_string_view", lambda _: False)(t):
        return "string"
    if pt.is_binary(t) or pt.is_large_binary(t) or pt.is_fixed_size_binary(t):
        return "binary"
    if pt.is_date(t):
        return "date"
    if pt.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pt.is_time(t):
        return "time"
    if pt.is_list(t) or pt.is_large_list(t) or pt.is_fixed_size_list(t):
        return f"array<{arrow_type_name(t.value_type)}>"
    if pt.is_map(t):
        return f"map<{arrow_type_name(t.key_type)},{arrow_type_name(t.item_type)}>"
    if pt.is_struct(t):
        inner = ",".join(f"{t.field(i).name}:{arrow_type_name(t.field(i).type)}" for i in range(t.num_fields))
        return f"struct<{inner}>"
    if pt.is_dictionary(t):
        return arrow_type_name(t.value_type)
    if t == pa.null():
        return "void"
    return str(t)


def store_and_key(uri: str) -> tuple[str, str]:
    """The store of a file's URI, named as PyArrow names it, and the file's plain path in that store.

    Only the store's name has to be a valid URI, so paths may hold spaces and
    other signs that URIs don't allow.
    """
    scheme, _, rest = uri.partition(":")
    if not rest.startswith("//"):
        return f"{scheme}:///", rest.lstrip("/")
    authority, _, key = rest[2:].partition("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return f"{scheme}://{authority}/", key.lstrip("/")


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import pyarrow.fs as pafs
    import pyarrow.parquet as pq

    stores: dict[str, tuple[pafs.FileSystem, str]] = {}
    for batch in batches:
        columns, types, rows = [], [], []
        for uri in batch["path"]:
            store, key = store_and_key(uri)
            if store not in stores:
                stores[store] = pafs.FileSystem.from_uri(store)
            fs, root = stores[store]
            with fs.open_input_file(f"{root.rstrip('/')}/{key}") as handle:
                footer = pq.ParquetFile(handle)
                schema = footer.schema_arrow
                rows.append(footer.metadata.num_rows)
            columns.append(list(schema.names))
            # Spark reads the old 96-bit timestamps as instants; Arrow shows no difference.
            leaves = [footer.schema.column(i) for i in range(len(footer.schema))]
            old_times = {leaf.path for leaf in leaves if leaf.physical_type == "INT96"}
            types.append(["timestamp" if f.name in old_times else arrow_type_name(f.type) for f in schema])
        yield pd.DataFrame({"path": batch["path"], "columns": columns, "types": types, "rows": rows})


def list_parquet_files(spark: SparkSession, root: str) -> DataFrame:
    """Paths (as URIs) of every ``*.parquet`` under ``root``; contents are not read."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(root)
        .select("path")
    )


def file_footers(spark: SparkSession, root: str) -> DataFrame:
    """One row per file: ``filename``, ``folder``, ``columns`` and ``types`` in stored order, ``rows``."""
    try:
        paths = list_parquet_files(spark, root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc).lower():
            raise FileNotFoundError(f"delivery root {root!r} does not exist") from exc
        raise
    footers = paths.mapInPandas(_read_footers, _FOOTER_SCHEMA)
    rel = relative_to_root(F.col("path"), root)
    return footers.select(
        rel.alias(FILENAME),
        parent_folder(rel).alias("folder"),
        "columns",
        "types",
        "rows",
    )


def file_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered file with its parent folder and ordered column names."""
    return file_footers(spark, root).select(FILENAME, "folder", "columns")


def file_types(spark: SparkSession, root: str) -> list[list[str]]:
    """Paths of all files, grouped so that the columns of each group have one type each."""
    footers = list_parquet_files(spark, root).mapInPandas(_read_footers, _FOOTER_SCHEMA)
    kinds = footers.groupBy("columns", "types").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect()
    found: dict[str, set[str]] = {}
    named = [({c.lower(): t for c, t in zip(k["columns"], k["types"], strict=True)}, k["paths"]) for k in kinds]
    for types, _ in named:
        for column, kind in types.items():
            found.setdefault(column, set()).add(kind)
    mixed = sorted(c for c, types in found.items() if len(types) > 1)
    groups: dict[tuple, list[str]] = {}
    for types, paths in sorted(named, key=lambda n: n[1]):
        groups.setdefault(tuple(types.get(c) for c in mixed), []).extend(paths)
    return list(groups.values())
