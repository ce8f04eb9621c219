"""Byte-level BPE token ids of long texts by tree reduction, and their text back.

A text is halved until its parts are short, each part is encoded, and
neighbours are joined. Where two parts meet, tokens may differ from those of
the whole text, so a window around the seam is encoded again. The window grows
to both sides until it begins and ends where white space follows another
character. The split pattern never takes such a place into the middle of a
match, and no match looks back, so all tokens outside the window stay. The
joined ids are those of the whole text encoded at once.

Decoding joins the bytes of the ids' halves the same way; there every seam is
safe.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How the rank files' vocabularies cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PART_CHARS = 1 << 14
PART_IDS = 1 << 14
#: Results go back to Spark after so many texts, so that a worker never holds those of a whole batch.
PIECE_ROWS = 256
FIRST_WINDOW = 64


class Codec:
    """Encodes and decodes texts by the ranks in the lines of a rank file: token in base 64, rank."""

    def __init__(self, rank_lines: bytes, part_chars: int = PART_CHARS) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self._ranks = ranks
        self._bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._part_chars = max(part_chars, 2)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        """Made on first use: it takes memory that decoding does without."""
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self._ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, low: int, high: int) -> list[int]:
        if high - low <= self._part_chars:
            return self._whole.encode_ordinary(text[low:high])
        middle = (low + high) // 2
        left, right = self._encode(text, low, middle), self._encode(text, middle, high)
        begin, end = _cut_before(text, low, middle), _cut_after(text, middle, high)
        if begin == end:
            return left + right
        again = self._whole.encode_ordinary(text[begin:end])
        kept = len(left) - self._count(reversed(left), text[begin:middle])
        dropped = self._count(iter(right), text[middle:end])
        return left[:kept] + again + right[dropped:]

    def _count(self, ids: Iterator[int], text: str) -> int:
        """How many of the ids make up ``text``, whose end is a token's end."""
        size, n = len(text.encode()), 0
        while size:
            size -= len(self._bytes[next(ids)])
            n += 1
        return n

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= PART_IDS:
            return b"".join(map(self._bytes.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _is_cut(text: str, at: int) -> bool:
    return text[at] in " \n" and not text[at - 1].isspace()


def _cut_before(text: str, low: int, middle: int) -> int:
    """The last safe cut up to ``middle``, or ``low``."""
    size, seen = FIRST_WINDOW, middle + 1
    while seen > low + 1:
        first = max(low + 1, seen - size)
        for at in range(seen - 1, first - 1, -1):
            if _is_cut(text, at):
                return at
        size, seen = size * 2, first
    return low


def _cut_after(text: str, middle: int, high: int) -> int:
    """The first safe cut from ``middle`` on, or ``high``."""
    for at in range(middle, high):
        if _is_cut(text, at):
            return at
    return high


def _pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for low in range(0, len(batch), PIECE_ROWS):
            yield batch.slice(low, PIECE_ROWS)


def token_ids(text: Column, rank_lines: bytes) -> Column:
    """Ids of each whole text as ``array<int>``; NULL and empty texts have none.

    ``rank_lines`` is the content of the rank file. Strings of special tokens
    are ordinary text.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(rank_lines)
        for texts in _pieces(batches):
            ids = [np.array(codec.encode(t), dtype=np.int32) if (t := x.as_py()) else [] for x in texts]
            bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids])))
            flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))

    return encode(text)


def decoded_bytes(ids: Column, rank_lines: bytes) -> Column:
    """The bytes that each array of ids stands for; NULL and empty arrays give none."""

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(rank_lines)
        for arrays in _pieces(batches):
            yield pa.array([codec.decode(x.values.to_pylist()) if x.is_valid else b"" for x in arrays], pa.binary())

    return decode(F.coalesce(ids, F.array().cast("array<int>")))
