"""Value comparison of whole rows, column by column.

Two deliveries of a key are the same copy when every payload column is equal:
NULL equals NULL, lists compare element by element, decimals by value and text
exactly. Hashes are not used, because a hash of several columns can collide on
shifted NULLs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(c: Column, dtype: T.DataType) -> Column:
    """The column in a form that can be compared and hashed: maps as their sorted entries."""
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def same_value(left: Column, right: Column, dtype: T.DataType) -> Column:
    """NULL-safe equality of two values of ``dtype``; never NULL itself."""
    return comparable(left, dtype).eqNullSafe(comparable(right, dtype))


def changed_columns(
    fields: Iterable[T.StructField], left_prefix: str, right_prefix: str
) -> Column:
    """Ascending array of the names whose values differ between two prefixed copies.

    ``fields`` are the payload columns; the columns ``{prefix}{name}`` must exist
    on both sides of the row.
    """
    fields = sorted(fields, key=lambda f: f.name)
    flags = [
        F.when(
            ~same_value(F.col(f"`{left_prefix}{f.name}`"), F.col(f"`{right_prefix}{f.name}`"), f.dataType),
            F.lit(f.name),
        )
        for f in fields
    ]
    if not flags:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flags), lambda x: x.isNotNull())
