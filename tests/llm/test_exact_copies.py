"""Exact copies against grouping in plain Python."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest

from ledgerqc.llm.exact_copies import BEGINNING, exact_copies, without_exact_copies
from ledgerqc.llm.queries import exact_copies_of_documents
from tests.conftest import data_root

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(FOLD)].append(doc_id)
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i == keep, digest) for i in ids]
    return sorted(found, key=str)


def results(found) -> list[tuple]:
    return sorted(map(tuple, found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str)


def odd_rows() -> list[tuple]:
    long = "word " * BEGINNING
    return [
        (1, "Same"), (2, "sAME"), (3, "same "), (4, "É"), (5, "é"), (6, None), (7, ""), (None, "same"), (None, "alone"),
        (8, long + "a"), (9, long + "b"), (10, long + "A"), (11, "twice"), (11, "twice"), (12, "Twin"), (12, "twin"),
    ]


def test_odd_rows_and_clashing_names(spark):
    rows = odd_rows()
    documents = spark.createDataFrame([(i, t, 0, 1, "x") for i, t in rows], "doc_id int, text string, word int, kept int, digest string")
    assert results(exact_copies(documents, all_digests=True)) == expected(rows)
    left = without_exact_copies(documents)
    assert left.columns == documents.columns
    kept = [(r["doc_id"], (r["text"] or "").translate(FOLD)) for r in left.collect()]
    assert sorted(kept, key=str) == sorted({(keep, (t or "").translate(FOLD)) for i, t in rows for j, keep, *_, d in expected(rows)
        if i == j and d == hashlib.sha256((t or "").translate(FOLD).encode()).hexdigest()}, key=str)


def test_unique_texts_are_settled_without_a_digest(spark):
    documents = spark.createDataFrame([(1, "a"), (2, "bb"), (3, "ccc"), (4, "CCC")], "doc_id int, text string")
    digests = {r["doc_id"]: r["text_sha256"] for r in exact_copies(documents).collect()}
    assert digests[1] is None and digests[2] is None and digests[3] == digests[4] is not None


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id int, text string")
    assert exact_copies(documents).count() == without_exact_copies(documents).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_all_documents(spark, tables):
    folder = os.path.join(data_root(), tables)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert results(exact_copies_of_documents(spark, folder)) == expected(rows)
