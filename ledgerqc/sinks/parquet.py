"""The combined Parquet export of the working ledger."""

from __future__ import annotations

import logging
import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerqc.functions.compare import comparable
from ledgerqc.sources.tree import without_position

log = logging.getLogger(__name__)


def _parts(path: str) -> tuple[str, tuple[str, ...]]:
    parsed = urlparse(path)
    if parsed.scheme and len(parsed.scheme) > 1 and parsed.scheme != "file":
        base, rest = f"{parsed.scheme}://{parsed.netloc}", parsed.path
    else:
        base, rest = "file", os.path.abspath(parsed.path if parsed.scheme == "file" else path)
    return base, tuple(p for p in rest.split("/") if p)


def paths_overlap(a: str, b: str) -> bool:
    """Whether one path lies inside the other (or they are the same)."""
    base_a, parts_a = _parts(a)
    base_b, parts_b = _parts(b)
    if base_a != base_b:
        return False
    n = min(len(parts_a), len(parts_b))
    return parts_a[:n] == parts_b[:n]


def content_metrics(df: DataFrame) -> dict[str, Column]:
    """Aggregates that tell one bag of rows from another whatever their order: a lost, doubled or changed row shows."""
    values = []
    for field in sorted(without_position(df).schema, key=lambda f: f.name):
        column = F.col(f"`{field.name}`")
        values += [column.isNull(), comparable(column, field.dataType)]
    row = F.xxhash64(*values).cast("decimal(20,0)")
    return {"content_rows": F.count(F.lit(1)), "content_sum": F.coalesce(F.sum(row), F.lit(0).cast("decimal(30,0)"))}


def same_content(written: DataFrame, expected: dict) -> bool:
    """Whether a table read back has the ``content_metrics`` that were taken from the rows written to it."""
    found = written.agg(*(c.alias(n) for n, c in content_metrics(written).items())).first().asDict()
    same = all(found[name] == expected[name] for name in found)
    (log.info if same else log.error)("%d rows read back, %d written, contents %s", found["content_rows"],
                                      expected["content_rows"], "equal" if same else "differ")
    return same


def export_with_metrics(
    df: DataFrame,
    path: str,
    input_root: str | None = None,
    single_file: bool = False,
    metrics: dict[str, Column] | None = None,
) -> dict:
    """Writes every ledger column as Snappy Parquet at ``path``, replacing earlier output.

    Returns ``rows`` (the number of rows written) and any extra ``metrics``
    (aggregate expressions such as NULL counts), all computed while writing, in
    the same pass. Rows are written unsorted as a directory of part files so the
    write scales; ``single_file=True`` funnels them through one task for small
    outputs. An output path that overlaps ``input_root`` is refused: the export
    must never overwrite, or be read back as, a delivery.
    """
    if input_root is not None and paths_overlap(path, input_root):
        raise ValueError(f"output path {path!r} overlaps the input root {input_root!r}")
    out = without_position(df)
    if single_file:
        out = out.repartition(1)
    observation = Observation("export")
    exprs = [F.count(F.lit(1)).alias("rows")] + [c.alias(n) for n, c in (metrics or {}).items()]
    observed = out.observe(observation, *exprs)
    observed.write.mode("overwrite").option("compression", "snappy").parquet(path)
    values = dict(observation.get)
    log.info("exported %d rows to %s", values["rows"], path)
    return values


def export_parquet(df: DataFrame, path: str, input_root: str | None = None, single_file: bool = False) -> int:
    """Writes the ledger as Snappy Parquet at ``path`` and returns the number of rows written."""
    return int(export_with_metrics(df, path, input_root, single_file)["rows"])
