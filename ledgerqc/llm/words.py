"""Words and word shingles of many texts at once, as numpy arrays over Arrow buffers.

Texts are split on their UTF-8 bytes: a table of 256 flags says which bytes
belong to words. Every word gets a 64-bit hash of its bytes, usually with A-Z
counted as a-z; the hash of a run of words combines theirs. Work goes slice by slice,
so memory follows the slice (or one long text), not the batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Functions that run on executors travel by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 4 << 20
SEGMENT_BYTES = 1 << 16
#: Shingle hashes keep this many bits, so a row number fits beside one in 64 bits.
HASH_BITS = 48

_MULTIPLIER = 0x9E3779B97F4A7C15


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 2`` of a column: their bytes and where each row begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """The words of a slice in order; row i has words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def byte_flags(separators: str) -> np.ndarray:
    """True for each byte that is not one of ``separators``."""
    flags = np.ones(256, dtype=bool)
    flags[list(separators.encode("latin-1"))] = False
    return flags


def not_white_space() -> np.ndarray:
    """Bytes of words that end at ASCII white space."""
    return byte_flags(" \t\n\x0b\x0c\r")


def letters_and_digits() -> np.ndarray:
    """Bytes of words made of ASCII letters and digits and of all characters beyond ASCII."""
    flags = np.zeros(256, dtype=bool)
    flags[128:] = True
    for low, high in ("09", "AZ", "az"):
        flags[ord(low) : ord(high) + 1] = True
    return flags


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Consecutive rows of a string column, at most ``max_bytes`` or one row at a time; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1, first + 1)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _powers(n: int, cache: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64."""
    if "n" not in cache or cache["n"] < n:
        both = []
        for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        cache.update(n=n, both=both)
    up, down = cache["both"]
    return up[:n], down[:n]


def split_words(part: Slice, is_word: np.ndarray, fold: bool = True) -> Words:
    """The words of every row of a slice: the longest runs of bytes flagged in ``is_word``.

    With ``fold``, hashes count A-Z as a-z.
    """
    data, offsets = part.data, part.offsets
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    codes = mix(codes + np.uint64(1))
    found = []
    at = 0
    while at < len(data):
        end = _segment_end(data, offsets, is_word, at)
        segment = data[at:end]
        inside = is_word[segment]
        cuts = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, end, "left")] - at
        before = np.concatenate(([False], inside[:-1]))
        before[cuts] = False
        after = np.concatenate((inside[1:], [False]))
        after[cuts - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        up, down = _powers(len(segment) + 1)
        sums = np.zeros(len(segment) + 1, dtype=np.uint64)
        np.cumsum(codes[segment] * up[:-1], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * down[starts]
        found.append((mix(hashes), starts + at, ends + at))
        at = end
    if not found:
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found, strict=True))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets, "left"))


def _segment_end(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, at: int) -> int:
    """The end of a segment from ``at`` that cuts no word; it grows while one word fills it."""
    size = SEGMENT_BYTES
    while at + size < len(data):
        end = at + size
        tail = max(at, end - 1024)
        gaps = np.flatnonzero(~is_word[data[tail:end]])
        cut = max(int(offsets[np.searchsorted(offsets, end, "right") - 1]), tail + int(gaps[-1]) + 1 if len(gaps) else 0)
        if cut > at:
            return cut
        size *= 2
    return len(data)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on; the last ``length - 1`` have none."""
    n = max(len(hashes) - length + 1, 0)
    runs = hashes[:n].copy()
    for j in range(1, length):
        runs *= np.uint64(_MULTIPLIER)
        runs += hashes[j : n + j]
    return mix(runs + np.uint64(length))


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every row's shingles in text order, and the row of each.

    A row with fewer words than ``length`` has one shingle, of all its words;
    a row without words has none.
    """
    counts = np.diff(words.bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    runs = np.zeros(len(words.hashes), dtype=np.uint64)
    full = run_hashes(words.hashes, length)
    runs[: len(full)] = full
    keep = np.arange(len(runs)) + length <= words.bounds[1:][row]
    for few in range(1, length):
        at = words.bounds[:-1][counts == few]
        if len(at):
            runs[at] = run_hashes(words.hashes, few)[at]
            keep[at] = True
    return runs[keep] >> np.uint64(64 - HASH_BITS), row[keep]


def distinct(hashes: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's different hashes in ascending order, and where each row's begin (``rows + 1`` bounds)."""
    step, found, sizes = 1 << (64 - HASH_BITS), [], []
    for first in range(0, max(rows, 1), step):
        low, high = np.searchsorted(row, (first, first + step))
        packed = ((row[low:high] - first).astype(np.uint64) << np.uint64(HASH_BITS)) | hashes[low:high]
        packed.sort()
        packed = packed[np.concatenate(([True], packed[1:] != packed[:-1]))] if len(packed) else packed
        found.append(packed & np.uint64((1 << HASH_BITS) - 1))
        sizes.append(np.bincount((packed >> np.uint64(HASH_BITS)).astype(np.int64), minlength=min(step, rows - first)))
    return np.concatenate(found), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
