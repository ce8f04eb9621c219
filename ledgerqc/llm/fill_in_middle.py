"""Fill-in-the-middle training texts, cut out of texts that are stored as seekable compressed frames.

A text is stored as independent zstandard frames. Each says how many units
(words with the white space before them, or white space at the end) have ended
by its own end. To cut a text after some unit, only the frame in which that
unit ends is decompressed; all others move to their new place as they are. The
rearranged text is again a list of frames, so readers take it frame by frame.

    stored = documents.select("doc_id", text_frames("text").alias("frames"))     # once
    stored.select("doc_id", fill_in_middle("frames", "doc_id", seed=7))          # for every epoch
"""

from __future__ import annotations

import hashlib
import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_MARKER_FRAMES = {marker: zstandard.compress(marker) for marker in (PREFIX, SUFFIX, MIDDLE)}
#: Order of the parts after each form's markers.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAMES = "array<struct<data: binary, units: bigint, chars: bigint>>"
_FRAME = pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())])
_WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def _chars(data: bytes) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def _unit_ends(piece: bytes) -> np.ndarray:
    """Where units end in a piece of text; the last one may go on in the next piece."""
    space = _WHITE_SPACE[np.frombuffer(piece, np.uint8)]
    return np.append(np.flatnonzero(~space[:-1] & space[1:]) + 1, len(piece))


def split_frames(text: bytes, frame_bytes: int = FRAME_BYTES) -> list[tuple[bytes, int, int]]:
    """Frames of a text: compressed bytes, and the units and characters that have ended by the frame's end."""
    packer, frames, units, chars, start = zstandard.ZstdCompressor(level=1), [], 0, 0, 0
    while start < len(text):
        end = min(start + frame_bytes, len(text))
        while end < len(text) and text[end] & 0xC0 == 0x80:
            end += 1
        piece = text[start:end]
        goes_on = end < len(text) and (_WHITE_SPACE[piece[-1]] or not _WHITE_SPACE[text[end]])
        units += len(_unit_ends(piece)) - bool(goes_on)
        chars += _chars(piece)
        frames.append((packer.compress(piece), units, chars))
        start = end
    return frames


def _cut(frames: list[dict], unit: int) -> tuple[int, int, int]:
    """The frame in which a unit ends, the bytes of it up to there, and the characters of the text up to there."""
    if unit == 0:
        return 0, 0, 0
    at = bisect_left(frames, unit, key=lambda f: f["units"])
    before = frames[at - 1] if at else {"units": 0, "chars": 0}
    piece = zstandard.decompress(frames[at]["data"])
    end = int(_unit_ends(piece)[unit - before["units"] - 1])
    return at, end, before["chars"] + _chars(piece[:end])


def _between(
    frames: list[dict], low: tuple[int, int, int], high: tuple[int, int, int], packer: zstandard.ZstdCompressor
) -> list[bytes]:
    """The frames from one cut to another; only those that are cut are packed anew."""
    moved = []
    for at in range(low[0], min(high[0] + 1, len(frames))):
        start, end = low[1] if at == low[0] else 0, high[1] if at == high[0] else None
        if start == 0 and end is None:
            moved.append(frames[at]["data"])
        elif piece := zstandard.decompress(frames[at]["data"])[start:end]:
            moved.append(packer.compress(piece))
    return moved


def rearrange(frames: list[dict], form: str, first: int, second: int) -> tuple[list[bytes], int | None, int | None]:
    """The text's frames in the order of a form, and the characters before the first cut and between both."""
    if form == "plain":
        return [f["data"] for f in frames], None, None
    low, high, packer = _cut(frames, first), _cut(frames, second), zstandard.ZstdCompressor(level=1)
    parts = {
        PREFIX: _between(frames, (0, 0, 0), low, packer), MIDDLE: _between(frames, low, high, packer),
        SUFFIX: _between(frames, high, (len(frames), 0, 0), packer),
    }
    output = [x for marker in FORMS[form] for x in (_MARKER_FRAMES[marker], *parts[marker])]
    return output, low[2], high[2] - low[2]


def restore(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text, piece by piece, from rearranged frames and their form."""
    if form == "plain":
        yield from map(zstandard.decompress, output)
        return
    parts: dict[bytes, list[bytes]] = {}
    for frame in output:
        piece = zstandard.decompress(frame) if len(frame) < 32 else b""
        if piece in FORMS[form] and piece not in parts:
            part = parts[piece] = []
        else:
            part.append(frame)
    for marker in (PREFIX, MIDDLE, SUFFIX):
        yield from map(zstandard.decompress, parts[marker])


def text_frames(text: str | Column, frame_bytes: int = FRAME_BYTES) -> Column:
    """Each whole text as ``struct<has_markers: boolean, frames: array<struct<data, units, chars>>>``.

    NULL and empty texts have no frames. ``has_markers`` says that the text
    contains a marker itself, so that it can't be told apart once rearranged.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    @arrow_udf(_FRAMES)
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            split = (split_frames(t.as_py(), frame_bytes) for t in texts)
            yield pa.array([[dict(zip(_FRAME.names, f, strict=True)) for f in frames] for frames in split], pa.list_(_FRAME))

    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker.decode()))
    return F.struct(marked.alias("has_markers"), pack(text.cast("binary")).alias("frames"))


def fill_in_middle(
    frames: str | Column, doc_id: str | Column, seed: int = 42, percent: int = 50, spm_percent: int = 80
) -> Column:
    """Cuts stored texts into prefix, middle and suffix, and moves the middle to the end.

    The result is a struct of ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``, an array of frames. ``percent`` of the
    documents are rearranged, ``spm_percent`` of these with the suffix first
    (``spm``, else ``psm``). The others stay as they are (``plain``), as do empty
    texts and those that contain a marker; they have no character counts. All
    choices follow from the seed and the id, so repeated rows get the same
    result. A NULL id counts as the empty text. Columns in, one column out:
    other columns and their names play no part.
    """
    frames = F.col(frames) if isinstance(frames, str) else frames
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    first, second, moved, order = (
        F.conv(F.substring(digest, at, 8), 16, 10).cast("bigint") for at in (1, 9, 17, 25)
    )
    n = F.coalesce(F.try_element_at(frames["frames"], F.lit(-1))["units"], F.lit(0))
    form = (
        F.when((n == 0) | frames["has_markers"] | (moved % 100 >= percent), "plain")
        .when(order % 100 < spm_percent, "spm").otherwise("psm")
    )

    @arrow_udf("struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, output: array<binary>>")
    def move(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        kind = pa.struct([
            ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
            ("output", pa.list_(pa.binary())),
        ])
        for columns in batches:
            rows = []
            for stored, n, form, low, high in zip(*columns, strict=True):
                output, prefix, middle = rearrange(stored.as_py(), form.as_py(), low.as_py(), high.as_py())
                rows.append((n.as_py(), form.as_py(), prefix, middle, output))
            yield pa.array([dict(zip(kind.names, row, strict=True)) for row in rows], kind)

    first, second = first % (n + 1), second % (n + 1)
    return move(frames["frames"], n, form, F.least(first, second), F.greatest(first, second))


def frames_text(output: str | Column) -> Column:
    """The text that rearranged frames hold."""

    @arrow_udf("string")
    def unpack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for outputs in batches:
            yield pa.array([b"".join(map(zstandard.decompress, x.as_py())).decode() for x in outputs], pa.string())

    return unpack(output)


def frame_digests(output: str | Column, form: str | Column) -> Column:
    """SHA-256 digests in hexadecimal of the rearranged text and of the original restored from it.

    Both are fed frame by frame, so no text is ever whole in memory.
    """

    def digest(pieces: Iterator[bytes]) -> str:
        total = hashlib.sha256()
        for piece in pieces:
            total.update(piece)
        return total.hexdigest()

    @arrow_udf("struct<output_sha256: string, restored_sha256: string>")
    def take(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            pairs = [(x.as_py(), form.as_py()) for x, form in zip(outputs, forms, strict=True)]
            yield pa.StructArray.from_arrays(
                [
                    pa.array([digest(map(zstandard.decompress, x)) for x, _ in pairs], pa.string()),
                    pa.array([digest(restore(x, form)) for x, form in pairs], pa.string()),
                ],
                names=["output_sha256", "restored_sha256"],
            )

    return take(output, form)
