"""Corpus operators on small tables with odd rows, against plain Python."""

from __future__ import annotations

import io
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerqc.llm import archives, byte_bpe, html_text, line_dedup, near_duplicates, quality_model, toxicity
from ledgerqc.llm.credentials import Automaton, credentials, find_credentials, labelled_credentials
from ledgerqc.llm.decontaminate import benchmark_passages, without_benchmark_passages
from ledgerqc.llm.labelled import Sample, labelled_sample
from ledgerqc.llm.line_dedup import without_repeated_lines
from ledgerqc.llm.near_duplicates import near_duplicate_groups, sketch, without_near_duplicates
from ledgerqc.llm.quality_rules import apply_quality_rules
from ledgerqc.llm.queries import vocabulary
from ledgerqc.operators import key_filter

DOCS = "doc_id bigint, text string, lang string, n_words string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def odd_documents(spark):
    """Copies, near copies, NULLs and empty texts; ``n_words`` clashes with a name the operators use."""
    base = words(80, 1)
    near = [*base[:40], "other", *base[41:]]
    rows = [
        (5, " ".join(base), "en", "x"), (3, " ".join(near), "en", None), (3, " ".join(near), "en", None),
        (9, " ".join(words(80, 2)), None, "y"), (10, None, "en", "z"), (11, "", None, None), (12, "One", "en", ""),
        (13, " \n \t", "en", ""), (None, " ".join(words(60, 3)), "en", ""), (14, "one", "de", ""),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_shingles_and_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    common, a, b = (rng.integers(0, 2**48, n, dtype=np.uint64) for n in (800, 100, 100))
    sets = [np.concatenate((common, a)), np.concatenate((common, b)), common[:1]]
    made = sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), 200)
    assert (made != 2**64 - 1).all()
    assert abs((made[0] == made[1]).mean() - 0.8) < 0.12


def test_near_duplicate_groups(spark):
    groups = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(odd_documents(spark)).collect()}
    assert {(5, 76, 3), (3, 76, 3), (9, 76, 9), (10, 0, 10), (11, 0, 11), (12, 1, 12), (14, 1, 12), (None, 56, None)} <= groups
    kept = without_near_duplicates(odd_documents(spark))
    assert kept.columns == ["doc_id", "text", "lang", "n_words"]
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 3, 9, 10, 11, 12, 13]


def test_near_duplicates_are_told_by_id_and_text(spark):
    base = words(80, 1)
    near = " ".join([*base[:40], "other", *base[41:]])
    a, b, c = (" ".join(words(70, seed)) for seed in (20, 21, 22))
    rows = [
        (1, " ".join(base), "en", ""), (None, near, "en", ""), (None, a, "en", ""), (None, a, "en", ""), (2, near, "en", ""),
        (2, b, "en", ""), (7, c, "en", ""), (7, c, "en", ""), (8, "", "en", ""), (8, "", "en", ""), (None, None, "en", ""),
        (None, None, "en", ""),
    ]
    kept = [(r["doc_id"], r["text"]) for r in without_near_duplicates(spark.createDataFrame(rows, DOCS)).collect()]
    expected = [(1, rows[0][1]), (None, a), (2, b), (7, c), (8, ""), (None, None), (None, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_repeated_lines_go(spark):
    long, other = words(60, 4), words(30, 5)
    near = [*long[:30], "changed", *long[31:]]
    rows = [
        (2, f"{' '.join(near)}\nshort line\n{' '.join(other)}", "en", ""), (1, f"{' '.join(long)}\nshort line", "en", ""),
        (3, " ".join(other).upper(), "en", ""), (4, None, "en", ""), (5, "", "en", ""),
    ]
    result = without_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert result.columns == ["doc_id", "text", "lang", "n_words"]
    assert {r["doc_id"]: r["text"] for r in result.collect()} == {
        1: rows[1][1], 2: " ".join(other), 3: "", 4: None, 5: ""
    }


def test_short_repeated_lines_go(spark):
    rows = [
        (1, "All rights reserved.\nOne\n\nfour words stand here", "en", ""), (2, "new\nall  rights reserved.\n\nrights reserved.", "en", ""),
        (3, "这是一个没有空格的段落。\nfour words stand", "zh", ""), (4, "这是一个没有空格的段落。\nfour words stand here too", "zh", ""),
    ]
    result = without_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert {r["doc_id"]: r["text"] for r in result.collect()} == {
        1: rows[0][1], 2: "new\n\nrights reserved.", 3: rows[2][1], 4: "four words stand here too"
    }


def test_lines_that_share_one_passage_are_not_compared(spark, monkeypatch):
    passage, a, b, end = words(5, 30), words(60, 31), words(60, 32), words(60, 33)
    rows = [(1, " ".join([*passage, *a]), "en", ""), (2, " ".join([*passage, *b]), "en", "")]
    rows += [(i, f"{' '.join([*a, *end])}\n{' '.join([*b, *end])}", "en", "") for i in (3, 4, 5)]
    staged = {}

    def stage(df, name, write=line_dedup.stage):
        staged[name] = write(df, name)
        return staged[name]

    monkeypatch.setattr(line_dedup, "stage", stage)
    left = {r["doc_id"]: r["text"] for r in without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1], 3: rows[2][1], 4: "", 5: ""}
    assert staged["first-pairs"].count() == 0


def test_repeated_lines_go_from_large_tables(spark, monkeypatch):
    for module in (line_dedup, key_filter):
        monkeypatch.setattr(module, "broadcast_if_small", lambda df: df)
    test_repeated_lines_go(spark)
    test_short_repeated_lines_go(spark)


def test_sketches_take_little_memory_at_once():
    texts = pa.array([" ".join(words(300, seed)) for seed in range(2000)])
    tracemalloc.start()
    for found, bounds, _ in near_duplicates._sets(texts, 5):
        sketch(found, bounds, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 32 << 20


def test_decoding_needs_no_encoder(monkeypatch):
    monkeypatch.setattr(byte_bpe.tiktoken, "Encoding", None)
    assert byte_bpe.Codec(b"YQ== 0\nYg== 1").decode([1, 0, 1]) == b"bab"


def test_benchmark_passages(spark):
    item, short = words(25, 6), ["tiny", "item"]
    documents = spark.createDataFrame([
        (1, " ".join([*words(20, 7), *item[3:14], *words(9, 8)]), "en", ""), (2, " ".join(item[:9]), "en", ""),
        (3, "A Tiny, item!", "en", ""), (4, None, "en", ""), (5, "", "en", ""),
    ], DOCS)
    benchmark = spark.createDataFrame([("a", " ".join(item)), ("b", " ".join(short)), ("c", None), (None, "tiny item")], "item_id string, text string")
    found = benchmark_passages(documents, benchmark, keep=("doc_id", "n_words"))
    result = {r[0]: (r["n_hit"], r["items"]) for r in found.collect()}
    assert result == {1: (11, ["a"]), 2: (0, []), 3: (2, ["b"]), 4: (0, []), 5: (0, [])}
    clean = without_benchmark_passages(documents, benchmark)
    assert sorted(r["doc_id"] for r in clean.collect()) == [2, 4, 5]


def test_tree_encoding_equals_whole_encoding(spark):
    codec, rng = byte_bpe.Codec(vocabulary(), part_chars=4), random.Random(0)
    parts = ["a", "the", " of", "  ", "\n", "'re", "12", "é", "中文", "!", "<|endoftext|>", " ", "\x1c", "😀"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        ids = codec.encode(text)
        assert ids == codec._whole.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
    table = spark.createDataFrame([("a b",), (None,), ("",), ("x" * 50_000,)], "text string")
    ids = byte_bpe.token_ids(F.col("text"), vocabulary())
    same = byte_bpe.decoded_bytes(ids, vocabulary()) == F.coalesce("text", F.lit("")).cast("binary")
    assert all(r[0] for r in table.select(same).collect())


def test_page_text(spark):
    # Pages made up for this test.
    page = (
        "<html><head><title>T</title><script>a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>Head &amp; line</h1><p>First  <b>par</b>agraph<p>Second</article>"
        "<div class='comments'><p>A reader says many words about all this and more</p></div><footer>Imprint</footer>"
    )
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p",)], "html string")
    texts = [r[0] for r in rows.select(html_text.main_text(F.col("html"))).collect()]
    assert texts == ["Head & line\n\nFirst paragraph\n\nSecond", "", "", ""]


def test_blocks_decide_on_pages_without_an_article():
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.train_tree(table[:, :-1], table[:, -1])
    long, other = " ".join(words(65, 30)), " ".join(words(40, 31))
    links = "<ul><li><a href=/1>Home</a></li><li><a href=/2>Latest news</a></li></ul>"
    pages = {
        f"<html><body><p>{long}</p></body></html>": [long],
        f"<body>{links}<h1>A title</h1><p>{long}</p>{links}</body>": ["A title", long],
        f"<body><div>{long}</div><div><a href=/3>{other}</a></div><p>{other}</p><div>All rights reserved</div></body>": [long, other],
        f"<body><div><a href=/1>{long}</a></div></body>": [],
        f"<body>{links}{links}</body>": [],
        f"<body><div>{' '.join(words(11, 32))}</div><article><h1>Title</h1><p>{long}</p></article></body>": ["Title", long],
    }
    for page, text in pages.items():
        assert html_text.page_text(page, tree) == "\n\n".join(text), page


def test_text_of_wrapped_pages():
    # Pages made up for this test.
    table = np.array(html_text.LABELLED_BLOCKS, dtype=float)
    tree = html_text.train_tree(table[:, :-1], table[:, -1])
    paragraphs = [" ".join(words(40, seed)) for seed in (30, 31, 32)]
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    menu, comments = "<nav><a href=/>Home</a></nav>", f"<div class=comments><p>{' '.join(words(30, 33))}</p></div>"
    for before, inside, after in (
        ("<form action=/>", f"{menu}<article>{body}</article>{comments}", "</form>"),
        ("<form action=/>", f"{menu}<div>{body}</div>{comments}", "</form>"),
        ("<div class='page with-sidebar'>", f"{menu}<main>{body}</main>{comments}", "</div>"),
        ("<form><div class=with-sidebar>", f"{menu}<div>{body}</div>{comments}", "</div></form>"),
    ):
        text = html_text.page_text(f"<body>{before}{inside}{after}", tree)
        assert text == html_text.page_text(f"<body>{inside}", tree)
        assert paragraphs[1] in text and comments[23:60] not in text
    for page in (
        f"<article>{body}{comments * 9}</article>",
        f"<article>{body}</article><div class=related><article>{' '.join(words(300, 34))}</article></div>",
    ):
        assert html_text.page_text(page, tree) == "\n\n".join(paragraphs)


def test_credentials(spark):
    # All credentials here are made up.
    examples = labelled_credentials()
    name, fresh = "payment key", labelled_credentials(seed=5)
    learned = Automaton(examples[name])
    assert np.mean([learned.likelihood(x) >= learned.least for x in fresh[name]]) > 0.9
    text = f"é Token: abcdefgh1 token=short {'0a' * 16} {fresh[name][0]} {'thewordsrunontogether' * 2}"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = [[(s["kind"], text[s["start"] : s["end"]]) for s in r[0]] for r in rows.select(credentials(F.col("text"))).collect()]
    assert found[0][:2] == [("assign", "Token: abcdefgh1"), ("hex", "0a" * 16)]
    assert found[0][2:] in ([("format", fresh[name][0])], [])
    assert found[1:] == [[], []]


def test_credentials_joined_to_names_and_addresses():
    # All credentials here are made up.
    formats = {name: Automaton(examples) for name, examples in labelled_credentials().items()}
    for name, fresh in labelled_credentials(seed=5).items():
        key = next(x for x in fresh if formats[name].likelihood(x) >= formats[name].least)
        for before, after in (("SERVICE_PAT=", "\n"), ("https://a.example/v1?key=", "&x=1"), ("https://a.example/hook/", "/send"), ("a+", "=")):
            found = find_credentials(before + key + after, formats)
            assert found == [("format", len(before), len(before) + len(key))], (name, before)


def test_quality_rules(spark):
    rows = apply_quality_rules(odd_documents(spark), keep=("doc_id",)).collect()
    assert len(rows) == 10
    assert {r["doc_id"] for r in rows if r["base_failed"]} == {10, 11, 12, 13, 14}
    assert not any(r["kept"] for r in rows if r["base_failed"])
    empty = apply_quality_rules(odd_documents(spark).limit(0), keep=("doc_id",))
    assert empty.collect() == []


def test_long_texts_without_common_words_are_dropped(spark):
    # Sentences and junk made up for this test.
    rng = random.Random(9)
    usual = {
        "en": "the of and to in a is that it for with was".split(), "de": "der die und den von zu das mit sich".split(),
        "zz": [],  # a language in other letters, without any of the common words
    }
    rows = []
    for lang, common in usual.items():
        for i in range(20):
            text = [rng.choice(common) if common and rng.random() < 0.3 else w for w in words(200, 100 + i)]
            rows.append((len(rows), " ".join(text if common else ["".join(chr(ord(c) + 1000) for c in w) for w in text]), lang, ""))
    rows += [(100, " ".join(words(300, 10)), "en", ""), (101, " ".join(words(300, 11)), None, ""), (102, " ".join(words(60, 12)), "en", "")]
    kept = {r["doc_id"] for r in apply_quality_rules(spark.createDataFrame(rows, DOCS), keep=("doc_id",)).collect() if r["kept"]}
    assert kept == {*range(60), 102}


@pytest.mark.parametrize(
    ("label", "fit", "score", "least"),
    [("toxic", toxicity.fit_toxicity, toxicity.score_texts, 0.95), ("quality", quality_model.fit_quality, quality_model.score_quality, 0.9)],
)
def test_classifiers_on_held_out_labels(spark, tables_dir, label, fit, score, least):
    folder = os.path.join(os.path.dirname(tables_dir), "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    model = fit(labelled_sample(documents, labels, label, fold != 0))
    held_out = documents.join(labels.filter(fold == 0), "doc_id").select("text", label).toArrow()
    right = (score(held_out["text"], model) >= 0.5) == held_out[label].to_numpy()
    assert right.mean() > least
    assert len(score(pa.array(["", None, "a" * 200_000]), model)) == 3
    assert fit(Sample([], np.zeros(0, int), np.zeros(0))) is not None


def test_arc_versions_and_warc(spark, scratch):
    # Captures made up for this test.
    html = {1: b"<p>same</p>", 2: b"<p>other\r\n\r\nWARC/1.0</p>", 3: b"<p>same</p>", 4: b""}
    os.makedirs(f"{scratch}/arc")
    for version, numbers in (("1", (3, 2)), ("2", (1, 4))):
        about = f"{version} 0 test\n{archives.ARC_FIELDS[version]}\n".encode()
        more = "200 - - 0 x.arc " if version == "2" else ""
        file = io.BytesIO()
        file.write(f"filedesc://x.arc 0.0.0.0 20240101000000 text/plain {more}{len(about)}\n".encode() + about + b"\n")
        for n in numbers:
            content = f"HTTP/1.1 200 OK\r\nContent-Length: {len(html[n])}\r\n{archives.CAPTURE_HEADER}: {n}\r\n\r\n".encode() + html[n]
            file.write(f"http://a.example/{n} 0.0.0.0 20240102030405 text/html {more}{len(content)}\n".encode() + content + b"\n")
        with open(f"{scratch}/arc/{version}.arc", "wb") as out:
            out.write(file.getvalue())
    archives.convert_arc(spark, f"{scratch}/arc", f"{scratch}/warc")
    rows = {r["capture"]: r for r in archives.read_warc(spark, f"{scratch}/warc").collect()}
    assert {n: (r["record_type"], r["refers_to"], r["payload_bytes"]) for n, r in rows.items()} == {
        1: ("response", None, 11), 2: ("response", None, 24), 3: ("revisit", 1, 11), 4: ("response", None, 0)
    }
    assert all(re.fullmatch("[A-Z2-7]{32}", r["payload_digest"]) for r in rows.values())
    assert rows[1]["payload_digest"] == rows[3]["payload_digest"]
