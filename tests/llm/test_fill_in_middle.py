"""Fill-in-the-middle texts against cutting and joining whole strings."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest

from ledgerqc.llm.fill_in_middle import fill_in_middle, frame_digests, frames_text, text_frames
from ledgerqc.llm.queries import fill_in_middle_of_documents
from tests.conftest import data_root

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    n = len(ends) - 1
    digest = sha256(f"42:{'' if doc_id is None else doc_id}")
    first, second, moved, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((ends[first % (n + 1)], ends[second % (n + 1)]))
    if not text or re.search("<[PSM]>", text) or moved % 100 >= 50:
        return doc_id, n, "plain", None, None, sha256(text), sha256(text), text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if order % 100 < 80:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, form, len(prefix), len(middle), sha256(output), sha256(text), output


@pytest.mark.parametrize("frame_bytes", [1, 3, 64])
def test_random_texts_in_small_frames(spark, frame_bytes):
    rng = random.Random(frame_bytes)
    pieces = [" ", " ", "\n", "a", "é", "日本", "<", "P>", "word", "\x0b", "."]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 40)))) for i in range(400)]
    rows += [(None, None), (None, "no id"), (5, ""), (7, "   "), (8, "x" * 300), (9, "a <S> b"), (9, "a <S> b")]
    moved = spark.createDataFrame(rows, "doc_id int, text string").select(
        "doc_id", fill_in_middle(text_frames("text", frame_bytes), "doc_id").alias("m")
    ).select("doc_id", "m.*")
    found = moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", frame_digests("output", "form").alias("d"),
        frames_text("output").alias("text"),
    ).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "d.*", "text")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str(expected(*row)) for row in rows)


def test_a_long_text_moves_whole_frames(spark):
    text = " ".join(f"word{i}" for i in range(100_000))
    documents = spark.createDataFrame([(i, text) for i in range(6)], "doc_id int, text string")
    stored = documents.select("doc_id", text_frames("text").alias("frames"))
    for doc_id, moved in stored.select("doc_id", fill_in_middle("frames", "doc_id", percent=100).alias("m")).collect():
        before = {bytes(f["data"]) for f in stored.first()["frames"]["frames"]}
        after = {bytes(f) for f in moved["output"]}
        assert len(before - after) <= 2, doc_id


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id int, text string")
    assert documents.select(fill_in_middle(text_frames("text"), "doc_id")).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_all_documents(spark, tables):
    folder = os.path.join(data_root(), tables)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = sorted(map(str, map(tuple, fill_in_middle_of_documents(spark, folder).collect())))
    assert found == sorted(str(expected(*row)[:-1]) for row in rows)
