"""Prepares a table of documents for language-model training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, reads further tables from the folder
``sf_dir`` and returns a DataFrame. Its result is written and read back before
the next stage begins, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerqc.llm.byte_bpe import decoded_bytes, token_ids
from ledgerqc.llm.decontaminate import without_benchmark_passages
from ledgerqc.llm.labelled import labelled_sample
from ledgerqc.llm.line_dedup import without_repeated_lines
from ledgerqc.llm.near_duplicates import without_near_duplicates
from ledgerqc.llm.queries import vocabulary
from ledgerqc.llm.toxicity import fit_toxicity, toxicity
from ledgerqc.session import stage
from ledgerqc.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, by a model trained on all labels of the folder."""
    all_documents = read_table(spark, sf_dir, "documents")
    model = fit_toxicity(labelled_sample(all_documents, read_table(spark, sf_dir, "labels"), "toxic", F.lit(True)))
    return docs.filter(toxicity(docs["text"], model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that an earlier line already has; ``n_chars`` follows the text.

    Documents of which no word is left are copies of earlier ones and go.
    """
    cleaned = without_repeated_lines(docs, drop_emptied=True)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return without_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the text again.

    The ids are written before they are decoded: both at once would take two Python workers for each task.
    """
    ranks = vocabulary()
    encoded = stage(docs.withColumn("token_ids", token_ids(docs["text"], ranks)), "token-ids")
    text = F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumn("decodes_back", decoded_bytes(F.col("token_ids"), ranks) == text)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
