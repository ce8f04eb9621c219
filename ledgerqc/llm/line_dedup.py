"""Removes lines that repeat an earlier line of any document, by an exact set-similarity join.

A line is the set of its shingles of five words. Two lines match if their sets
have a Jaccard similarity of at least 0.8. A line of one to four words is a
single shingle of all its words, so it matches only lines of the same words. Of
matching lines the first stays, by document id and place in the document.

The join orders each line's shingles by rarity. If two sets match, their first
fifths share a shingle, so only those are joined. Size and position of the
shared shingle rule out most pairs, and the rest are compared in full. Rarity is
counted over all documents in a table of hashed shingles, so a passage that
many lines share comes last in each; shingles that share an entry only make the
order less sharp.

Lines are kept as numbers: where they stand, a key and a 64-bit mark of the set,
and their rare shingles. Marks differ in no more bits than the sets do in
shingles, so they rule out most of the remaining pairs. Only texts with lines
that may still match are read again, for the full sets of these.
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
from ledgerqc.llm.words import Slice, Words, distinct, mix, not_white_space, run_hashes, slices, split_words
from ledgerqc.operators.key_filter import join_few_keys, probably_among, surely_not_among
from ledgerqc.session import broadcast_if_small, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
COUNT_BITS = 20
_RARITY_BITS, _TOKEN_BITS = 6, 42

_LINES = "array<struct<line: int, key: bigint, n: int, mark: bigint, tokens: array<bigint>>>"
_COUNT_PARTS = 64
_SLICE_BYTES = 1 << 20


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each hash occur in the lines of a table with one column of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, dtype=np.int32)
        for batch in batches:
            for part in slices(batch.column(0), _SLICE_BYTES):
                runs, _ = _shingles(split_words(_by_line(part)[0], not_white_space()))
                total += np.bincount(_slot(runs), minlength=len(total)).astype(np.int32)
        parts = [x.tobytes() for x in np.split(total, _COUNT_PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_COUNT_PARTS), pa.int32()), pa.array(parts)], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_part: dict[int, np.ndarray] = {}
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                by_part[part] = by_part.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
            sums = [x.tobytes() for x in by_part.values()]
            yield pa.RecordBatch.from_arrays([pa.array(by_part, pa.int32()), pa.array(sums, pa.binary())], names=["part", "counts"])

    schema = "part int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition(_COUNT_PARTS, "part").mapInArrow(add, schema).toArrow()
    counts = np.zeros((_COUNT_PARTS, (1 << COUNT_BITS) // _COUNT_PARTS), dtype=np.int64)
    for part, found in zip(rows["part"].to_pylist(), rows["counts"].to_pylist(), strict=True):
        counts[part] += np.frombuffer(found, np.int64)
    return counts.ravel()


def _slot(runs: np.ndarray) -> np.ndarray:
    """The entry of each shingle in the table of counts."""
    return (runs >> np.uint64(_TOKEN_BITS - COUNT_BITS)).astype(np.int64)


def _by_line(part: Slice) -> tuple[Slice, np.ndarray, np.ndarray]:
    """The slice with lines as its rows, the text that each line is in, and its number there."""
    breaks = np.flatnonzero(part.data == 10) + 1
    text = np.searchsorted(part.offsets, breaks - 1, "right") - 1
    starts = np.concatenate((part.offsets[:-1], breaks))
    text = np.concatenate((np.arange(len(part.offsets) - 1), text))
    order = np.lexsort((starts, text))
    text = text[order]
    number = np.arange(len(text)) - np.searchsorted(text, text, "left")
    return Slice(0, part.data, np.append(starts[order], len(part.data))), text, number


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of all lines of five words or more in text order, and the line of each."""
    runs = run_hashes(words.hashes, SHINGLE_WORDS) >> np.uint64(64 - _TOKEN_BITS)
    row = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[: len(runs)]
    inside = np.arange(len(runs)) + SHINGLE_WORDS <= words.bounds[1:][row]
    return runs[inside], row[inside]


def _short_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The lines of one to four words, and a hash of all words of each."""
    counts = np.diff(words.bounds)
    rows, hashes = [], []
    for few in range(1, SHINGLE_WORDS):
        at = np.flatnonzero(counts == few)
        places = words.bounds[at][:, None] + np.arange(few)
        rows.append(at)
        hashes.append(run_hashes(words.hashes[places.ravel()], few)[::few])
    return np.concatenate(rows), np.concatenate(hashes)


def _tokens(words: Words, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's different shingles, rarest first, and where each line's begin."""
    runs, row = _shingles(words)
    tokens = (rarity[_slot(runs)].astype(np.uint64) << np.uint64(_TOKEN_BITS)) | runs
    return distinct(tokens, row, len(words.bounds) - 1)


def _lines(text: Column, counts: np.ndarray, of_lines: np.ndarray | None = None) -> Column:
    """Per text its lines with words: number, key of the set, its size and mark, and the shingles to join by, rarest first.

    With the sieve ``of_lines``, only lines that pass it come, with all their
    shingles. Lines under five words are compared by key alone: they have size 0
    and no shingles, and come only without a sieve.
    """
    rarity = np.minimum(np.log2(counts + 1) * 2, (1 << _RARITY_BITS) - 1).astype(np.uint8)
    kinds = [("line", pa.int32()), ("key", pa.int64()), ("n", pa.int32()), ("mark", pa.int64()), ("tokens", pa.list_(pa.int64()))]
    line = pa.struct(kinds)

    @arrow_udf(_LINES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for part in slices(texts, _SLICE_BYTES):
                lines, text_row, number = _by_line(part)
                words = split_words(lines, not_white_space())
                sets, bounds = _tokens(words, rarity)
                size = np.diff(bounds)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(sets + np.uint64(1)))))
                keys = mix(sums[bounds[1:]] - sums[bounds[:-1]]) >> np.uint64(1)
                marks = _marks(sets, bounds)
                if of_lines is None:
                    kept, of = size > 0, np.where(size > 0, size - (LEAST_PERCENT * size + 99) // 100 + 1, 0)
                    short, hashes = _short_lines(words)
                    kept[short], keys[short] = True, hashes >> np.uint64(1)
                else:
                    kept = (size > 0) & passes(of_lines, keys)
                    of = np.where(kept, size, 0)
                taken = np.arange(len(sets)) < np.repeat(bounds[:-1] + of, size)
                found.append((
                    np.bincount(text_row[kept], minlength=len(part.offsets) - 1), number[kept], keys[kept], size[kept],
                    marks[kept], of[kept], sets[taken],
                ))
            if not found:
                yield pa.array([], pa.list_(line))
                continue
            per_text, number, keys, size, marks, of, sets = (np.concatenate(x) for x in zip(*found, strict=True))
            bounds = pa.array(np.concatenate(([0], np.cumsum(of))), pa.int32())
            rows = pa.StructArray.from_arrays(
                [
                    pa.array(number, pa.int32()), pa.array(keys.view(np.int64)), pa.array(size, pa.int32()),
                    pa.array(marks.view(np.int64)), pa.ListArray.from_arrays(bounds, pa.array(sets.view(np.int64))),
                ],
                fields=list(line),
            )
            yield pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(per_text))), pa.int32()), rows)

    return find(text)


def _marks(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """64 bits for each set; every shingle flips one of them."""
    flips = np.zeros(len(sets) + 1, dtype=np.uint64)
    np.bitwise_xor.accumulate(np.uint64(1) << (sets & np.uint64(63)), out=flips[1:])
    return flips[bounds[1:]] ^ flips[bounds[:-1]]


def _among(tokens: Column, bits: np.ndarray) -> Column:
    """The shingles of a list that pass the sieve, each with its place in the list."""
    kind = pa.struct([("token", pa.int64()), ("at", pa.int32())])

    @arrow_udf("array<struct<token: bigint, at: int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            bounds = lists.offsets.to_numpy().astype(np.int64)
            sets = lists.values.to_numpy()[bounds[0] : bounds[-1]]
            bounds -= bounds[0]
            taken = passes(bits, sets.view(np.uint64))
            place = np.arange(len(sets)) - np.repeat(bounds[:-1], np.diff(bounds))
            found = pa.StructArray.from_arrays([pa.array(sets[taken]), pa.array(place[taken], pa.int32())], fields=list(kind))
            before = np.concatenate(([0], np.cumsum(taken)))
            yield pa.ListArray.from_arrays(pa.array(before[bounds], pa.int32()), found)

    return find(tokens)


def _matching(pairs: DataFrame, texts: DataFrame, lines: DataFrame, counts: np.ndarray) -> DataFrame:
    """Keys ``key`` of the pairs ``key, earlier`` whose full sets match."""
    keys = stage(pairs.select(F.explode(F.array("key", "earlier")).alias("key")).distinct(), "lines-to-compare")
    sources = lines.join(broadcast_if_small(keys), "key", "left_semi").groupBy("key").agg(F.min("text_key").alias("text_key"))
    sources = stage(sources, "texts-to-compare")
    wanted = _lines(F.col("text"), counts, of_lines=build_sieve(keys, "key"))
    # Not staged: both joins use the rows as they are shuffled here.
    contents = (
        probably_among(texts, sources, "text_key").select("text_key", F.explode(wanted).alias("l"))
        .select("text_key", "l.key", "l.tokens").join(broadcast_if_small(sources), ["key", "text_key"], "left_semi")
        .groupBy("key").agg(F.any_value("tokens").alias("tokens"))
    )
    earlier = contents.select(F.col("key").alias("earlier"), F.col("tokens").alias("tokens_b"))
    same = F.size(F.array_intersect("tokens", "tokens_b"))
    return (
        pairs.join(contents, "key")
        .join(earlier, "earlier")
        .select("key", (F.size("tokens") + F.size("tokens_b")).alias("both"), same.alias("same"))
        .filter(100 * F.col("same") >= LEAST_PERCENT * (F.col("both") - F.col("same")))
        .select("key")
        .distinct()
    )


def _place() -> Column:
    """Where a line stands, in the order in which the first of matching lines stays."""
    return F.struct("doc_id", "line", "text_key")


def _first_copies(lines: DataFrame, copied: DataFrame) -> DataFrame:
    """One of the lines of each set, the first; ``copied`` has the sets of several lines and where their first is."""
    few = broadcast_if_small(copied)
    if few is not copied:
        single, several = lines.join(few, "key", "left_anti"), lines
    else:
        single, several = surely_not_among(lines, copied, "key"), probably_among(lines, copied, "key")
        single = single.unionByName(several.join(copied, "key", "left_anti"))
    return single.unionByName(several.join(few, "key").filter(_place() == F.col("first")).drop("first").dropDuplicates(["key"]))


def _rare_shingles(lines: DataFrame) -> DataFrame:
    """``token, key, first, n, mark, at``: the different lines with rare shingles that two or more of them have.

    Some shingles of a single line pass the sieve too. ``first`` is where the line stands, ``at`` the shingle's place in it.
    """
    common = stage(
        lines.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("sets"))
        .filter("sets > 1").select("token"),
        "shared-shingles",
    )
    found = F.explode(_among(F.col("tokens"), build_sieve(common, "token")))
    places = lines.select("key", "n", "mark", _place().alias("first"), found.alias("t"))
    return stage(places.select("t.token", "key", "first", "n", "mark", "t.at"), "lines-by-shingle")


def repeated_lines(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, text_key, n_removed, removed``: numbers of the lines to remove, for documents that have any.

    Lines count from 0. Documents without an id come first in the order. Rows
    with the same id and text are one document and share the result.
    """
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    counts = shingle_counts(texts.select("text"))
    lines = stage(
        texts.select("doc_id", "text_key", F.explode(_lines(F.col("text"), counts)).alias("l")).select("doc_id", "text_key", "l.*"),
        "lines",
    )
    copied = lines.groupBy("key").agg(F.min(_place()).alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    copied = stage(copied.drop("copies"), "copied-lines")
    shared = _rare_shingles(_first_copies(lines.filter("n > 0"), copied))
    line = F.struct("first", "key", "n", "mark", "at")
    groups = shared.groupBy("token").agg(F.min(line).alias("f"), F.max(line).alias("l"), F.count(F.lit(1)).alias("sets"))
    columns = ("key", "n", "mark", "at")
    groups = groups.select("token", "sets", *(F.col(f"f.{c}").alias(f"{c}_0") for c in columns), *(F.col(f"l.{c}") for c in columns))
    # Two lines are a pair already; only shingles of more lines are joined with these.
    groups = stage(groups.filter((F.col("sets") > 2) | ((F.col("sets") == 2) & _possible("_0"))), "first-lines-by-shingle")
    shared = join_few_keys(shared, groups.filter("sets > 2").drop("sets", *columns), "token").filter("key <> key_0")
    near = groups.filter("sets = 2").select("key", "key_0").unionByName(shared.filter(_possible("_0")).select("key", "key_0"))
    pairs = stage(near.withColumnRenamed("key_0", "earlier").distinct(), "first-pairs")
    matched = stage(_matching(pairs, texts, lines, counts), "first-matches")
    rest = shared.select("token", "key", "first", "n", "mark", "at")
    others = rest.select("token", *(F.col(c).alias(f"{c}_b") for c in ("key", "first", "n", "mark", "at")))
    open_pairs = stage(
        rest.join(broadcast_if_small(matched), "key", "left_anti")
        .join(others, "token")
        .filter((F.col("first_b") < F.col("first")) & _possible("_b"))
        .select("key", F.col("key_b").alias("earlier"))
        .distinct(),
        "open-pairs",
    )
    matched = stage(matched.unionByName(_matching(open_pairs, texts, lines, counts)), "matched-lines")
    lines = lines.select("doc_id", "text_key", "line", "key")
    removed = (
        lines.join(broadcast_if_small(copied), "key", "left")
        .join(broadcast_if_small(matched.withColumn("matched", F.lit(True))), "key", "left")
        .filter(F.coalesce("matched", _place() != F.col("first"), F.lit(False)))
    )
    return stage(
        removed.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("line")).alias("removed"))
        .withColumn("n_removed", F.size("removed").cast("bigint")),
        "removed-lines",
    )


def _possible(other: str) -> Column:
    """Whether a set can match another, whose columns end in ``other``, if the shingle at the given places is the first they share.

    Two sets are joined on every rare shingle they share, the first included,
    so a matching pair always passes there.
    """
    n, m = F.col("n"), F.col(f"n{other}")
    most = F.least(n - F.col("at"), m - F.col(f"at{other}"))
    differing = F.bit_count(F.col("mark").bitwiseXOR(F.col(f"mark{other}")))
    return (
        (100 * F.least(n, m) >= LEAST_PERCENT * F.greatest(n, m))
        & (100 * most >= LEAST_PERCENT * (n + m - most))
        & ((100 + LEAST_PERCENT) * differing <= (100 - LEAST_PERCENT) * (n + m))
    )


def without_repeated_lines(
    documents: DataFrame, text: str = "text", doc_id: str = "doc_id", drop_emptied: bool = False
) -> DataFrame:
    """All documents with repeated lines taken out of their text; other columns stay as they are, whatever their names.

    A text whose every line goes is empty; NULL stays NULL. With
    ``drop_emptied``, documents that lose all their words this way go too: each
    of their lines stands in an earlier document.
    """
    removed = repeated_lines(documents, text, doc_id)
    same = documents[doc_id].eqNullSafe(removed["doc_id"]) & (F.xxhash64(documents[text]) == removed["text_key"])
    numbers = removed["removed"]
    left = F.filter(F.split(documents[text], "\n"), lambda line, i: ~F.array_contains(numbers, i))
    cleaned = F.when(numbers.isNull(), documents[text]).otherwise(F.array_join(left, "\n"))
    result = documents.join(broadcast_if_small(removed), same, "left")
    if drop_emptied:
        result = result.filter(numbers.isNull() | cleaned.rlike(r"[^ \t\n\x0B\f\r]"))
    return result.select(*(cleaned.alias(c) if c == text else documents[c] for c in documents.columns))
