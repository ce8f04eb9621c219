"""Which delivered files repeat the entries of which earlier files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerqc.functions.paths import FILENAME, date_text_from_path, valid_date
from ledgerqc.session import stage


def file_overlaps(keys: DataFrame, key: str = "key") -> DataFrame:
    """``first_file, second_file, shared_keys, second_keys, repeated_pct`` for files with keys in common.

    The first file is the one with the earlier valid date, undated ones last,
    then by path. ``repeated_pct`` is the share of the second file's keys that
    the first has too: 100 if it was sent again in full.

    Keys that came in the same files are counted together before files are
    paired, so the pairs made follow the number of different sets of files and
    not the number of keys.
    """
    delivered = stage(keys.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), FILENAME).distinct(), "keys-by-file")
    date = valid_date(date_text_from_path(FILENAME))
    place = F.struct(date.isNull().alias("undated"), date.alias("date"), F.col(FILENAME).alias("file"))
    together = (
        delivered.groupBy("key").agg(F.sort_array(F.collect_list(place)).alias("places")).filter(F.size("places") > 1)
        .groupBy(F.transform("places", lambda p: p["file"]).alias("files")).agg(F.count(F.lit(1)).alias("keys"))
    )
    pairs = together.select("keys", "files", F.posexplode("files").alias("at", "first_file")).select(
        "keys", "first_file", F.explode(F.slice("files", F.col("at") + 2, F.size("files"))).alias("second_file")
    )
    shared = pairs.groupBy("first_file", "second_file").agg(F.sum("keys").alias("shared_keys"))
    sizes = delivered.groupBy(F.col(FILENAME).alias("second_file")).agg(F.count(F.lit(1)).alias("second_keys"))
    return shared.join(sizes, "second_file").select(
        "first_file", "second_file", "shared_keys", "second_keys", (F.col("shared_keys") / F.col("second_keys") * 100).alias("repeated_pct")
    )
