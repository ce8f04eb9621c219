"""Comparison of re-sent copies with the original delivery of their key.

For every non-NULL key delivered two or more times, the first row in delivery
order (valid date ascending with undated rows last, then filename, then
position in the file) is the original. Every other row of the key is a copy,
and is *exact* when all payload columns (all but the key and the delivery
tags) equal the original's by value, NULL equal to NULL.

Plan: a narrow aggregate finds each duplicated key's original by its delivery
rank (partial aggregation absorbs hot keys). Rows of keys delivered once are
dropped against it before anything wide is shuffled, and the rest are written
once. Copies then meet their original, one row per key, in a join between
written rows, whose partitions the planner can split where one key has many
copies. Values are compared one by one in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerqc.functions.compare import changed_columns
from ledgerqc.functions.paths import FILENAME, ROW_IN_FILE, SOURCE_DATE, date_text_from_path
from ledgerqc.operators.duplicates import delivery_rank
from ledgerqc.operators.key_filter import join_few_keys
from ledgerqc.session import stage

ORIG = "orig__"
_FIRST = "_first"
_N = "_n"


def payload_fields(df: DataFrame, key: str) -> list[T.StructField]:
    """The payload columns of a ledger: all but the key, ``filename``, ``source_date`` and position."""
    skip = {key, FILENAME, SOURCE_DATE, ROW_IN_FILE}
    return [f for f in df.schema.fields if f.name not in skip]


def _with_position(df: DataFrame) -> DataFrame:
    # Without a position, rows of one file are told apart by a per-scan id;
    # the loaders always provide the real position.
    if ROW_IN_FILE in df.columns:
        return df
    return df.withColumn(ROW_IN_FILE, F.monotonically_increasing_id())


def copy_pairs(df: DataFrame, key: str) -> DataFrame:
    """Every copy of a duplicated key next to its original.

    Columns: the copy's columns, then ``orig__filename``, ``orig__source_date``
    and every payload column of the original as ``orig__<name>``, then
    ``changed_columns`` (ascending names of differing payload columns).
    """
    df = _with_position(df)
    k = F.col(f"`{key}`")
    fields = payload_fields(df, key)
    first_name, first_row = f"{ORIG}{FILENAME}", f"{ORIG}{ROW_IN_FILE}"
    firsts = stage(
        df.filter(k.isNotNull())
        .groupBy(k)
        .agg(F.count(F.lit(1)).alias(_N), F.min(delivery_rank(df)).alias(_FIRST))
        .filter(F.col(_N) >= 2)
        .select(k, F.col(f"{_FIRST}.{FILENAME}").alias(first_name), F.col(f"{_FIRST}.{ROW_IN_FILE}").alias(first_row)),
        "first-deliveries",
    )
    # source_date is a function of filename, so it is derived again after the joins.
    is_original = (F.col(FILENAME) == F.col(first_name)) & (F.col(ROW_IN_FILE) == F.col(first_row))
    tagged = join_few_keys(df.drop(SOURCE_DATE), firsts, key).withColumn("_is_original", is_original)
    tagged = stage(tagged.drop(first_name, first_row), "repeated-keys")
    originals = tagged.filter("_is_original").select(
        k, F.col(FILENAME).alias(first_name), *(F.col(f"`{f.name}`").alias(f"{ORIG}{f.name}") for f in fields)
    )
    copies = tagged.filter("NOT _is_original").drop("_is_original")
    pairs = copies.join(originals, on=key, how="inner").select(
        *[c for c in copies.columns if c != ROW_IN_FILE],
        date_text_from_path(FILENAME).alias(SOURCE_DATE),
        F.col(ROW_IN_FILE),
        F.col(f"{ORIG}{FILENAME}"),
        date_text_from_path(f"{ORIG}{FILENAME}").alias(f"{ORIG}{SOURCE_DATE}"),
        *[F.col(f"`{ORIG}{f.name}`") for f in fields],
    )
    return pairs.withColumn("changed_columns", changed_columns(fields, "", ORIG))


def copy_change_counts(df: DataFrame, key: str, pairs: DataFrame | None = None) -> DataFrame:
    """One row: ``exact_copies, copies_with_changes`` and the per-column changed-copy counts.

    ``columns_that_changed`` maps each payload column to the number of copies
    that differ from their original in it; columns with no change are left out.
    """
    fields = payload_fields(df, key)
    pairs = pairs if pairs is not None else copy_pairs(df, key)
    changed = F.col("changed_columns")
    per_col = [F.count_if(F.array_contains(changed, f.name)).alias(f.name) for f in fields]
    counts = pairs.agg(
        F.count_if(F.size(changed) == 0).cast("bigint").alias("exact_copies"),
        F.count_if(F.size(changed) > 0).cast("bigint").alias("copies_with_changes"),
        F.struct(*per_col).alias("_per_col") if per_col else F.lit(None).alias("_per_col"),
    )
    if per_col:
        names = F.array(*[F.lit(f.name) for f in fields])
        values = F.array(*[F.col(f"_per_col.`{f.name}`").cast("bigint") for f in fields])
        as_map = F.map_filter(F.map_from_arrays(names, values), lambda _, v: v > 0)
    else:
        as_map = F.create_map().cast("map<string,bigint>")
    return counts.select("exact_copies", "copies_with_changes", as_map.alias("columns_that_changed"))


def changed_column_counts(df: DataFrame, key: str, pairs: DataFrame | None = None) -> DataFrame:
    """``column_name, changed_copies`` for every payload column some copy changed."""
    counts = copy_change_counts(df, key, pairs)
    return counts.select(F.explode("columns_that_changed").alias("column_name", "changed_copies"))


def copy_change_details(df: DataFrame, key: str, pairs: DataFrame | None = None) -> DataFrame:
    """Every copy with its original's delivery, whether it is exact, and the columns that differ."""
    pairs = pairs if pairs is not None else copy_pairs(df, key)
    return pairs.select(
        F.col(f"`{key}`"),
        FILENAME,
        SOURCE_DATE,
        F.col(f"{ORIG}{FILENAME}").alias("original_filename"),
        F.col(f"{ORIG}{SOURCE_DATE}").alias("original_source_date"),
        (F.size("changed_columns") == 0).alias("exact"),
        "changed_columns",
    )


def drop_exact_copies(df: DataFrame, key: str) -> DataFrame:
    """Every row except verbatim re-sends: rows equal in payload to an earlier row of their key.

    Grouping by (key, payload) keeps the first delivery of each distinct
    version; NULL-key rows all pass. The group-by is a hash aggregate with a
    partial step, so a key re-sent many times verbatim collapses map-side.
    """
    df = _with_position(df)
    k = F.col(f"`{key}`")
    fields = payload_fields(df, key)
    groups, restore = [], {}
    for f in fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.MapType):
            # Maps cannot be grouped; group by their sorted entries instead.
            groups.append(F.array_sort(F.map_entries(c)).alias(f"_m_{f.name}"))
            restore[f.name] = F.first(c).alias(f.name)
        else:
            groups.append(c)
    rank = F.struct(delivery_rank(df).alias("r"), F.col(SOURCE_DATE).alias(SOURCE_DATE))
    kept = (
        df.filter(k.isNotNull())
        .groupBy(k, *groups)
        .agg(F.min(rank).alias(_FIRST), *restore.values())
    )
    tail = [
        F.col(f"{_FIRST}.r.{FILENAME}").alias(FILENAME),
        F.col(f"{_FIRST}.{SOURCE_DATE}").alias(SOURCE_DATE),
        F.col(f"{_FIRST}.r.{ROW_IN_FILE}").alias(ROW_IN_FILE),
    ]
    kept = kept.select(*[F.col(f"`{c}`") for c in df.columns if c not in (FILENAME, SOURCE_DATE, ROW_IN_FILE)], *tail)
    return kept.select(*df.columns).unionByName(df.filter(k.isNull()))
