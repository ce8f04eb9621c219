"""Normalisation of free-text code columns such as ``entry_type``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as stray white space around a code: space, tab, CR, LF,
# vertical tab and form feed.
_EDGE_SPACE = r"^[ \t\r\n\u000B\f]+|[ \t\r\n\u000B\f]+$"


def fold_text(c: str | Column) -> Column:
    """Leading and trailing white space removed, then lower case; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))
