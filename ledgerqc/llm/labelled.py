"""Bounded samples of labelled documents for fitting text classifiers on the driver."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The most rows that a sample takes of each class, and the characters after which it takes no further text.
ROWS_PER_CLASS = 2000
CHARS_PER_CLASS = 20_000_000


class Sample(NamedTuple):
    """Texts with labels 0 or 1, and each text's weight, which restores the classes' shares among all labels."""

    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, usable: Column, rows_per_class: int = ROWS_PER_CLASS
) -> Sample:
    """At most ``rows_per_class`` documents for each of the labels 0 and 1, the same ones on every run.

    ``usable`` says which rows of ``labels`` may be learned from. Documents are
    taken whole in the order of a hash of their id, until a class has
    CHARS_PER_CLASS characters; that bounds the driver's memory. NULL texts are
    passed over.
    """
    known = labels.filter(usable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    chosen = known.filter("label = 0").orderBy(*order).limit(rows_per_class).unionByName(
        known.filter("label = 1").orderBy(*order).limit(rows_per_class)
    )
    before = Window.partitionBy("label").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .filter("text IS NOT NULL")
        .withColumn("taken", F.coalesce(F.sum(F.length("text")).over(before), F.lit(0)))
        .filter(F.col("taken") < CHARS_PER_CLASS)
        .select("doc_id", "text", "label")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    y = rows["label"].to_numpy().astype(np.int64)
    found = np.maximum(np.bincount(y, minlength=2), 1)
    weights = np.array([counts.get(0, 0), counts.get(1, 0)]) / found
    weights = weights[y] if len(y) else np.zeros(0)
    return Sample(rows["text"].to_pylist(), y, weights / max(weights.mean(), 1e-9) if len(y) else weights)
