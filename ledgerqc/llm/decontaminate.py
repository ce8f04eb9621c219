"""Finds benchmark passages in documents by winnowed fingerprints.

Texts are compared as sequences of lower-case words. A passage counts when ten
words in a row (``WINDOW``) stand in both texts; a benchmark item with fewer
words counts as a whole.

Winnowing hashes every five words in a row (``GRAM``) and keeps, of each
window's six hashes, the smallest. The choice depends on the window's words
alone, so a shared window gives the same fingerprint in both texts: no shared
passage is missed. Documents keep only fingerprints that the benchmark may have
too. Each is extended to the windows around it, and a join on the windows'
hashes leaves the true ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerqc.llm.sieve import build_sieve, passes
from ledgerqc.llm.words import HASH_BITS, Words, letters_and_digits, run_hashes, slices, split_words
from ledgerqc.session import broadcast_if_small, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 10
GRAM = 5

_MARKS = "n_words bigint, windows array<struct<print: bigint, window: bigint, at: int, length: int>>"


def winnow(words: Words, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """``(window's first word, its fingerprint)`` for every window inside a row."""
    prints = run_hashes(words.hashes, gram)
    n = max(len(words.hashes) - window + 1, 0)
    least = prints[:n].copy()
    for j in range(1, window - gram + 1):
        np.minimum(least, prints[j : n + j], out=least)
    row_end = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    first = np.flatnonzero(np.arange(n) + window <= row_end)
    return first, least[first]


def _marks(texts: pa.Array, bits: np.ndarray | None, short: list[int]) -> pa.Array:
    """Word count and windows of each text; with ``bits``, only windows whose fingerprint passes.

    ``short`` lists lengths below WINDOW at which runs of words count too;
    without ``bits`` a short text gives itself as one window.
    """
    counts, marks = [], []
    for part in slices(texts):
        words = split_words(part, letters_and_digits())
        size = np.diff(words.bounds)
        found = []
        for length in [WINDOW, *(short if bits is not None else range(1, WINDOW))]:
            if length == WINDOW:
                at, prints = winnow(words)
            else:
                row_end = np.repeat(words.bounds[1:], size)
                at = np.flatnonzero(np.arange(len(row_end)) + length <= row_end)
                if bits is None:
                    at = words.bounds[:-1][size == length]
                prints = run_hashes(words.hashes, length)[at]
            prints = prints >> np.uint64(64 - HASH_BITS)
            if bits is not None:
                kept = passes(bits, prints)
                at, prints = at[kept], prints[kept]
            runs = run_hashes(words.hashes, length)[at] if len(at) else prints
            found.append((at, prints, runs, np.full(len(at), length)))
        at, prints, runs, lengths = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(at, kind="stable")
        at = at[order]
        row = np.searchsorted(words.bounds, at, "right") - 1
        marks.append((
            np.bincount(row, minlength=len(size)), prints[order].astype(np.int64), runs[order].view(np.int64),
            at - words.bounds[row], lengths[order],
        ))
        counts.append(size)
    if not counts:
        return pa.array([], pa.struct([("n_words", pa.int64()), ("windows", pa.list_(_window_type()))]))
    per_row, prints, runs, at, lengths = (np.concatenate(x) for x in zip(*marks, strict=True))
    windows = pa.StructArray.from_arrays(
        [pa.array(prints), pa.array(runs), pa.array(at, pa.int32()), pa.array(lengths, pa.int32())],
        fields=list(_window_type()),
    )
    bounds = pa.array(np.concatenate(([0], np.cumsum(per_row))), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(counts), pa.int64()), pa.ListArray.from_arrays(bounds, windows)],
        names=["n_words", "windows"],
    )


def _window_type() -> pa.StructType:
    return pa.struct([("print", pa.int64()), ("window", pa.int64()), ("at", pa.int32()), ("length", pa.int32())])


def _marked(text: Column, bits: np.ndarray | None = None, short: list[int] | None = None) -> Column:
    @arrow_udf(_MARKS)
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _marks(texts, bits, short or [])

    return marks(text)


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: the columns ``keep``, ``text_key``, ``n_words``, ``n_hit``, ``items``.

    ``n_hit`` counts the document's words inside passages it shares with the
    benchmark; ``items`` lists the items concerned, as text, in order.
    ``text_key`` is a hash of the document's text. Rows are judged one by one,
    so repeated documents each get their result. A NULL or empty text has no
    words; an item without words matches nothing, and one without an id counts
    towards ``n_hit`` but is not listed.
    """
    passages = stage(
        benchmark.select(F.col(item).cast("string").alias("item"), _marked(F.col(text)).alias("m"))
        .select("item", F.explode("m.windows").alias("w"))
        .select("item", "w.*"),
        "benchmark-windows",
    )
    short = [r["length"] for r in passages.filter(F.col("length") < WINDOW).select("length").distinct().collect()]
    bits = build_sieve(passages, "print")
    marked = stage(
        documents.select(
            *(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)),
            F.xxhash64(F.col(text)).alias("text_key"),
            _marked(F.col(text), bits, short).alias("m"),
        ).select("*", F.monotonically_increasing_id().alias("row"), "m.n_words", "m.windows").drop("m"),
        "document-windows",
    )
    owners = stage(
        passages.groupBy("window", "length").agg(F.sort_array(F.collect_set("item")).alias("owners")),
        "window-items",
    )
    shared = (
        marked.select("row", F.explode("windows").alias("w"))
        .select("row", "w.window", "w.at", "w.length")
        .join(broadcast_if_small(owners, 100_000), ["window", "length"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct("at", (F.col("at") + F.col("length")).alias("end")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items"),
        )
        .select("row", _covered(F.col("spans")).alias("n_hit"), "items")
    )
    return marked.join(shared, "row", "left").select(
        *(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)),
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _covered(spans: Column) -> Column:
    """Number of positions inside any of the spans, which are in order of their start."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        start,
        lambda seen, s: F.struct(
            (seen["n"] + F.greatest(s["end"] - F.greatest(s["at"], seen["upto"]), F.lit(0))).alias("n"),
            F.greatest(seen["upto"], s["end"]).alias("upto"),
        ),
        lambda seen: seen["n"],
    )


def without_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id"
) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns, whatever their names."""
    found = stage(
        benchmark_passages(documents, benchmark, text, item).filter("n_hit > 0").select("text_key").distinct(),
        "contaminated",
    )
    return documents.join(broadcast_if_small(found), F.xxhash64(documents[text]) == found["text_key"], "left_anti")
