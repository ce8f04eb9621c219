"""Column expressions that read delivery metadata out of file paths.

A delivery is a file whose path carries its arrival date as ``YYYY-MM-DD``
somewhere in a folder or file name. The date is kept as text (``source_date``)
so that undated paths (``''``) and impossible dates (``2024-02-30``) survive as
values of their own; ``valid_date`` is the strict calendar reading of it.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern of a delivery date inside a path: four, two and two ASCII digits.
DATE_IN_PATH = r"(\d{4}-\d{2}-\d{2})"

# Names of the columns the loaders add to every ledger row.
FILENAME = "filename"
SOURCE_DATE = "source_date"
# Position of a row inside its delivered file (0-based); an orderable value
# that breaks ties between rows of one file. Loaders add it; outputs drop it.
ROW_IN_FILE = "row_in_file"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text_from_path(path: str | Column) -> Column:
    """First ``dddd-dd-dd`` text anywhere in ``path``; ``''`` when there is none."""
    return F.regexp_extract(_col(path), DATE_IN_PATH, 1)


def valid_date(date_text: str | Column = SOURCE_DATE) -> Column:
    """The date text read as a real calendar date, NULL for ``''`` or ``2024-02-30``."""
    return F.try_to_date(_col(date_text), "yyyy-MM-dd")


def decoded_path(uri: str | Column) -> Column:
    """Spark's ``_metadata.file_path`` is a URL-encoded URI; give the path as written.

    ``+`` is protected first because the decoder would turn it into a space.
    """
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))


def path_part(root: str) -> str:
    """The path component of a root given as a local path or a URI, no trailing slash."""
    parsed = urlparse(root)
    if parsed.scheme and len(parsed.scheme) > 1:
        path = parsed.path
    else:
        path = os.path.abspath(root)
    return path.rstrip("/") or "/"


def relative_to_root(path: str | Column, root: str) -> Column:
    """Root-relative form of a decoded file path (scheme and authority ignored)."""
    bare = F.regexp_replace(_col(path), _SCHEME, "")
    prefix = path_part(root)
    prefix = prefix if prefix.endswith("/") else prefix + "/"
    return F.when(
        F.startswith(bare, F.lit(prefix)), F.substr(bare, F.lit(len(prefix) + 1))
    ).otherwise(bare)


def parent_folder(path: str | Column) -> Column:
    """Name of the immediate parent folder of a path (``''`` for a top-level file)."""
    parts = F.split(_col(path), "/")
    return F.when(F.size(parts) >= 2, F.element_at(parts, -2)).otherwise(F.lit(""))


def path_sort_key(path: str | Column) -> Column:
    """Orders paths by their '/'-separated parts, compared as text part by part."""
    return F.split(_col(path), "/")
