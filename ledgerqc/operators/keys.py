"""Resolution of the unique-key column the duplicate jobs group by."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerqc.functions.paths import ROW_IN_FILE

log = logging.getLogger(__name__)

# Key wanted by default, and the columns tried in turn when it is absent.
DEFAULT_KEY = "transaction_id"
FALLBACK_KEYS = ("entry_id", "transaction_id")


def resolve_unique_key(columns: DataFrame | Iterable[str], requested: str = DEFAULT_KEY) -> str:
    """Name of the column that identifies an entry: ``requested`` or, without it, the first of FALLBACK_KEYS.

    Names are case-sensitive. A table with none of them can't be checked for
    duplicates, which is a ``ValueError``.
    """
    available = set(columns.columns if isinstance(columns, DataFrame) else columns) - {ROW_IN_FILE}
    choices = [name for name in (requested, *FALLBACK_KEYS) if name in available]
    if not choices:
        raise ValueError(f"entries have no key column: wanted {requested!r}, the table has {sorted(available)}")
    if choices[0] != requested:
        log.warning("entries are identified by %r, as the table has no column %r", choices[0], requested)
    return choices[0]


def key_column_frame(spark: SparkSession, df: DataFrame, requested: str = DEFAULT_KEY) -> DataFrame:
    """The resolved key as a one-row DataFrame ``key_column``."""
    schema = T.StructType([T.StructField("key_column", T.StringType(), False)])
    return spark.createDataFrame([(resolve_unique_key(df, requested),)], schema)
