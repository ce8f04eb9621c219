"""Quality rules for texts: counts of words, symbols and repeats, and distance from each language's usual text.

Every text gives two histograms: the classes of its characters, and its common
words. A language's reference is the mean of the histograms of all its texts
that pass the counting rules. A text is dropped if no language's reference is
near it, by Jensen-Shannon distance, in both. The limit for words follows from
the reference: it lies below the distance of a text without any common word.
Languages that hardly use the common words are told by characters alone.
Histograms of short texts say little, so each comparison needs a least length;
below it a text passes.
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

from ledgerqc.llm.words import (
    Slice, byte_flags, letters_and_digits, not_white_space, run_hashes, slices, split_words,
)
from ledgerqc.session import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

#: Most frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in a is that it for with was as are be on this by not have from at or"
    " der die und den von zu das mit sich des auf für ist im dem nicht ein eine"
    " le la les et un une est que dans qui par pour du au pas sur ne se"
    " el los las y en del con su para al lo como más o pero"
).split()
#: Characters that form a class each, before the classes of white space, other ASCII and all others.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", ";:'\"()-", "!?", SYMBOLS)
N_CLASSES = len(CLASSES) + 3

#: Largest distance from a reference, and the words a text needs to be compared.
MOST_CHARACTER_DISTANCE = 0.25
CHARACTER_LEAST_WORDS = 10
WORD_LEAST_WORDS = 100
#: The limit for words, as a share of the distance of a text without common words.
WORD_LIMIT_SHARE = 0.75
#: Share of common words from which a language's texts are compared by words.
LEAST_COMMON_SHARE = 0.05

#: Passing texts that a language needs for a reference, and their least share of all passing texts.
LEAST_TEXTS = 20
LEAST_TEXT_SHARE = 0.01

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_MEASURES = ", ".join(f"{c} bigint" for c in _COUNTS) + ", histogram array<float>"


def _row_sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])


def _repeats(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its row has it more than once, and whether its row had it before."""
    order = np.lexsort((keys, row))
    same = (keys[order][1:] == keys[order][:-1]) & (row[order][1:] == row[order][:-1])
    often, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    often[order[1:]] = same
    often[order[:-1]] |= same
    return often, before


def _character_classes() -> np.ndarray:
    classes = np.full(256, N_CLASSES - 2)
    classes[128:] = N_CLASSES - 1
    classes[list(b" \t\n\x0b\x0c\r")] = N_CLASSES - 3
    for i, characters in enumerate(CLASSES):
        classes[list(characters.encode())] = i
    return classes


def _common_word_hashes() -> np.ndarray:
    words = pa.array(COMMON_WORDS)
    return np.concatenate([split_words(part, letters_and_digits()).hashes for part in slices(words)])


def measure(part: Slice, common: np.ndarray) -> list[np.ndarray]:
    """The five counts of each text, and its histogram: shares of character classes, then of common words."""
    data, offsets = part.data, part.offsets
    rows = len(offsets) - 1
    begins = (data & 0xC0) != 0x80
    in_word = not_white_space()[data]
    words = split_words(part, not_white_space(), fold=False)
    n_words = np.diff(words.bounds)
    lines = split_words(part, byte_flags("\n"), fold=False)
    line_row = np.repeat(np.arange(rows), np.diff(lines.bounds))
    with_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    repeated_line = np.zeros(len(line_row), bool)
    repeated_line[with_word] = _repeats(lines.hashes[with_word], line_row[with_word])[1]
    word_row = np.repeat(np.arange(rows), n_words)
    at = np.flatnonzero(np.arange(len(word_row)) + REPEAT_WINDOW <= words.bounds[1:][word_row])
    often, _ = _repeats(run_hashes(words.hashes, REPEAT_WINDOW)[at], word_row[at])
    edges = np.zeros(len(word_row) + 1, np.int64)
    edges[at[often]] += 1
    np.subtract.at(edges, at[often] + REPEAT_WINDOW, 1)
    in_repeat = np.cumsum(edges)[:-1] > 0
    row = np.repeat(np.arange(rows), np.diff(offsets))
    characters = np.bincount((row * N_CLASSES + _character_classes()[data])[begins], minlength=rows * N_CLASSES)
    plain = split_words(part, letters_and_digits())
    rank = np.argsort(common)
    place = rank[np.minimum(np.searchsorted(common[rank], plain.hashes), len(common) - 1)]
    place = np.where(common[place] == plain.hashes, place, len(common))
    plain_row = np.repeat(np.arange(rows), np.diff(plain.bounds))
    n = len(common) + 1
    used = np.bincount(plain_row * n + place, minlength=rows * n).reshape(rows, n)
    characters = characters.reshape(rows, N_CLASSES)
    return [
        n_words,
        _row_sums(begins & in_word, offsets),
        _row_sums((~byte_flags(SYMBOLS))[data], offsets),
        _row_sums(repeated_line, lines.bounds),
        _row_sums(in_repeat, words.bounds),
        np.column_stack([x / np.maximum(x.sum(1, keepdims=True), 1) for x in (characters, used)]),
    ]


def measures(text: Column) -> Column:
    """The counts and the histogram of each whole text as a struct; NULL counts as an empty text."""

    @arrow_udf(_MEASURES)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common = _common_word_hashes()
        for texts in batches:
            parts = [measure(part, common) for part in slices(texts, 1 << 17)]
            parts = parts or [measure(Slice(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)), common)]
            *counts, histogram = (np.concatenate(x) for x in zip(*parts, strict=True))
            bounds = pa.array(np.arange(len(histogram) + 1) * histogram.shape[1], pa.int32())
            shares = pa.ListArray.from_arrays(bounds, pa.array(histogram.ravel().astype(np.float32)))
            yield pa.StructArray.from_arrays(
                [*(pa.array(c, pa.int64()) for c in counts), shares], names=[*_COUNTS, "histogram"]
            )

    return count(text)


def distances(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, from 0 to 1, of each histogram (row) to each reference (column)."""
    found = np.ones((len(histograms), len(references)))
    for i, reference in enumerate(references):
        middle = (histograms + reference) / 2
        total = np.zeros(len(histograms))
        for side in (histograms, np.broadcast_to(reference, histograms.shape)):
            total += (side * np.log2(np.where(side > 0, side, 1) / np.where(middle > 0, middle, 1))).sum(1) / 2
        found[:, i] = np.sqrt(np.maximum(total, 0))
    return found


def word_limits(references: np.ndarray) -> np.ndarray:
    """Largest word distance from each reference; 1, which all texts meet, for languages that lack the common words."""
    without = np.zeros((1, references.shape[1]))
    without[0, -1] = 1
    return np.where(1 - references[:, -1] >= LEAST_COMMON_SHARE, WORD_LIMIT_SHARE * distances(without, references)[0], 1)


def apply_quality_rules(
    documents: DataFrame, text: str = "text", language: str = "lang", keep: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: the columns ``keep``, the five counts, ``base_failed``, both distances and ``kept``.

    References cover the languages named in ``language`` that have at least
    LEAST_TEXTS passing texts and one in a hundred of all, so a few texts under
    a stray name set no standard. Texts of other languages, or of none, are judged
    all the same. Without any reference, only the counting rules decide.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    measured = stage(
        documents.select(
            *(F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)),
            F.col(language).alias("language"),
            measures(F.col(text)).alias("m"),
        ).select("*", "m.*").drop("m").withColumn("base_failed", failed),
        "text-measures",
    )
    size = N_CLASSES + len(COMMON_WORDS) + 1
    usual = measured.filter(~failed & F.col("language").isNotNull())
    enough = max(LEAST_TEXTS, LEAST_TEXT_SHARE * usual.count())
    means = (
        usual.groupBy("language")
        .agg(F.count(F.lit(1)).alias("texts"), *(F.avg(F.col("histogram")[i]).alias(f"h{i}") for i in range(size)))
        .filter(F.col("texts") >= enough)
        .orderBy("language")
        .drop("language", "texts")
        .collect()
    )
    references = np.array([list(r) for r in means]).reshape(-1, size)

    limits = word_limits(references[:, N_CLASSES:])

    @arrow_udf("characters double, words double, far_characters boolean, far boolean")
    def distance(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arrays in batches:
            h = arrays.flatten().to_numpy().reshape(-1, size).astype(float)
            characters, words = (distances(h[:, s], references[:, s]) for s in (slice(N_CLASSES), slice(N_CLASSES, None)))
            near = characters <= MOST_CHARACTER_DISTANCE
            yield pa.StructArray.from_arrays(
                [
                    *(pa.array(x.min(1, initial=1)) for x in (characters, words)),
                    *(pa.array(~x.any(1)) for x in (near, near & (words <= limits))),
                ],
                names=["characters", "words", "far_characters", "far"],
            )

    far = F.lit(len(references) > 0) & (
        ((F.col("n_words") >= CHARACTER_LEAST_WORDS) & F.col("d.far_characters"))
        | ((F.col("n_words") >= WORD_LEAST_WORDS) & F.col("d.far"))
    )
    return measured.withColumn("d", distance("histogram")).select(
        *(F.col(f"k{i}").alias(c) for i, c in enumerate(keep)),
        *_COUNTS,
        "base_failed",
        F.col("d.characters").alias("character_distance"),
        F.col("d.words").alias("word_distance"),
        (~F.col("base_failed") & ~far).alias("kept"),
    )
