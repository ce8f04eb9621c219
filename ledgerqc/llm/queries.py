"""Corpus queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerqc.llm.byte_bpe import decoded_bytes, token_ids
from ledgerqc.llm.credentials import PATTERNS, credentials
from ledgerqc.llm.decontaminate import benchmark_passages
from ledgerqc.llm.exact_copies import exact_copies
from ledgerqc.llm.fill_in_middle import fill_in_middle, frame_digests, text_frames
from ledgerqc.llm.html_text import main_text
from ledgerqc.llm.labelled import labelled_sample
from ledgerqc.llm.line_dedup import without_repeated_lines
from ledgerqc.llm.near_duplicates import near_duplicate_groups
from ledgerqc.llm.quality_model import fit_quality, quality
from ledgerqc.llm.quality_rules import apply_quality_rules
from ledgerqc.llm.toxicity import fit_toxicity, toxicity
from ledgerqc.sources.tables import read_table


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words stand in passages of the benchmark, and in how many items."""
    found = benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), keep=("doc_id",)
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the vocabulary for many languages; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken").read_bytes()


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of its token ids and of the text they decode to."""
    ranks = vocabulary()
    documents = read_table(spark, tables_dir, "documents")
    encoded = documents.select("doc_id", token_ids(F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def _fold(parts: int) -> Column:
    """The document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of fold 0 of 5 are held out from training."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", _fold(5) != 0))
    scored = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; labels of fold 2 of 4 are held out from training."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    network = fit_quality(labelled_sample(documents, labels, "quality", _fold(4) != 2))
    scored = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def quality_rules_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts behind the quality rules for every document, and whether it passes them."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"), keep=("doc_id",))


def credentials_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where they stand."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", credentials(F.col("text")).alias("spans"))
    kinds = [kind for kind, _, _ in PATTERNS]
    return documents.select(
        "doc_id",
        *(F.size(_of_kinds([kind])).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_written(_of_kinds(kinds)), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(kinds))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def near_duplicates_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, compared by pairs of words, and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), words=2)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines taken out that an earlier line of any document already has."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(documents)


def exact_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts but for the case of A-Z, and which of them stays."""
    found = exact_copies(read_table(spark, tables_dir, "documents"), all_digests=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def fill_in_middle_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, and digests of the result and of the text it restores to."""
    stored = read_table(spark, tables_dir, "documents").select("doc_id", text_frames("text").alias("stored"))
    moved = stored.select("doc_id", fill_in_middle("stored", "doc_id").alias("moved")).select("doc_id", "moved.*")
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", frame_digests("output", "form").alias("digests")
    ).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "digests.*")
