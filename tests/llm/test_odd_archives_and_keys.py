"""Archives as old crawlers wrote them, and texts with many credentials. All captures and credentials are made up."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerqc.llm import archives
from ledgerqc.llm.credentials import Automaton, find_credentials, labelled_credentials
from ledgerqc.llm.exact_copies import without_exact_copies
from ledgerqc.llm.line_dedup import without_repeated_lines
from ledgerqc.llm.near_duplicates import without_near_duplicates
from ledgerqc.llm.decontaminate import without_benchmark_passages
from ledgerqc.llm.quality_rules import apply_quality_rules


def test_captures_of_other_kinds_and_fields_with_spaces(spark, scratch):
    page = b"HTTP/1.0 200 OK\nServer: old\n\n<p>text</p>"
    records = [
        (b"dns:a.example 192.0.2.1 20010203040506 text/dns", b"20010203040506\na.example. 60 IN A 192.0.2.1\n"),
        (b"http://a.example/my page.html 192.0.2.1 20010203040506 text/html; charset=latin-1", page),
        (b"http://a.example/x 192.0.2.1 20010203040506 text/html", b"HTTP/1.0 204 No Content"),
    ]
    about = f"1 0 test\n{archives.ARC_FIELDS['1']}\n".encode()
    os.makedirs(f"{scratch}/arc")
    with open(f"{scratch}/arc/old.arc", "wb") as out:
        out.write(b"filedesc://old.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n")
        for line, content in records:
            out.write(b"%s %d\n%s\n" % (line, len(content), content))
    captures = {r["uri"]: r for r in archives.read_arc(spark, f"{scratch}/arc").collect()}
    assert {uri: (r["content_type"], bytes(r["payload"])) for uri, r in captures.items()} == {
        "dns:a.example": ("text/dns", records[0][1]), "http://a.example/my page.html": ("text/html; charset=latin-1", b"<p>text</p>"),
        "http://a.example/x": ("text/html", b""),
    }
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    info = b"software: test\r\n"
    with open(f"{scratch}/warc/info.warc", "wb") as out:
        out.write(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(info), info))
    found = sorted((r["record_type"], r["payload_bytes"], r["payload_digest"] is None) for r in archives.read_warc(spark, f"{scratch}/warc").collect())
    assert found == [("resource", len(records[0][1]), False), ("response", 0, False), ("response", 11, False), ("warcinfo", len(info), True)]


def test_keys_between_many_others_take_linear_time():
    formats = {name: Automaton(examples) for name, examples in labelled_credentials().items()}
    key = "xoxb-2048161024-4096-aBcDeFgHiJkLmNoPqRsTuVwXyZ0123456789"[:56]
    text = " ".join([f"{i:032x}" for i in range(20_000)] + [key])
    start = time.perf_counter()
    found = find_credentials(text, formats)
    assert time.perf_counter() - start < 10
    assert len(found) == 20_001 and found[-1] == ("format", len(text) - len(key), len(text))


CLASHING = ("_doc_id", "_text_key", "text_key", "removed", "digest", "key", "n", "first", "line", "token", "set_key", "component")


@pytest.mark.parametrize("rows", [0, 3])
def test_clashing_names_and_empty_tables(spark, rows):
    text = " ".join(f"word{i}" for i in range(60))
    given = [(1, text), (2, text), (3, "short text")][:rows]
    documents = spark.createDataFrame(given, "doc_id int, text string").select("*", *(F.lit("x").alias(c) for c in CLASHING))
    benchmark = spark.createDataFrame([("a", text)], "item_id string, text string")
    kept = {
        "exact": without_exact_copies(documents), "near": without_near_duplicates(documents),
        "lines": without_repeated_lines(documents, drop_emptied=True), "benchmark": without_benchmark_passages(documents, benchmark),
    }
    ids = {name: sorted(r["doc_id"] for r in df.collect()) for name, df in kept.items()}
    assert ids == ({"exact": [2, 3], "near": [1, 3], "lines": [1, 3], "benchmark": [3]} if rows else dict.fromkeys(kept, []))
    assert all(df.columns == documents.columns for df in kept.values())


def test_a_stray_language_code_sets_no_standard(spark):
    usual = [(i, " ".join(["the of and to in a is that it for"] * 2 + [f"word{i * 7 + j} of the" for j in range(60)]), "en") for i in range(30)]
    junk = " ".join(f"zq{i}x|{i}" for i in range(150))
    rows = [*usual, (100, junk, "en")]
    verdicts = [
        {r["doc_id"]: r["kept"] for r in apply_quality_rules(spark.createDataFrame(rows + more, "doc_id int, text string, lang string"), keep=("doc_id",)).collect()}
        for more in ([], [(101, junk, "zz")])
    ]
    assert verdicts[0][100] is verdicts[1][100] is verdicts[1][101] is False
    assert all(verdicts[1][i] for i in range(30))
