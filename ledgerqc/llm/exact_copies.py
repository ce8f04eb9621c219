"""Groups documents with equal texts, reading a whole text again only where a copy is likely.

Texts are equal if they are the same after A-Z is read as a-z. Candidates are
narrowed step by step: by length, then by a hash of the text's beginning, then
by a SHA-256 digest of the whole text. The first two come from one pass over the
texts and are kept in a narrow table. Which classes hold two or more texts goes
to all tasks as a table of bits of fixed size, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerqc.session import broadcast_if_small, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Characters at the beginning of a text that the second step compares.
BEGINNING = 256
#: 2**24 bits in words of 64: at most 262,144 rows to broadcast.
CLASS_BITS = 24


def folded(text: Column) -> Column:
    """The text with A-Z as a-z, and NULL as the empty text."""
    text = F.coalesce(text, F.lit(""))
    # lower() is faster, but changes letters beyond ASCII too.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _likely_copies(texts: DataFrame) -> DataFrame:
    """``word, bits``: a bit is set for every length and beginning that two or more texts share."""
    seen = stage(texts.select("length", "beginning"), "text-beginnings")
    lengths = seen.groupBy("length").count().filter("count > 1").select("length")
    classes = (
        seen.join(broadcast_if_small(stage(lengths, "shared-lengths")), "length", "left_semi")
        .groupBy("length", "beginning").count().filter("count > 1")
    )
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), _place().bitwiseAND(63).cast("int"))
    return classes.select(_word().alias("word"), one.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def _place() -> Column:
    return F.xxhash64("length", "beginning").bitwiseAND((1 << CLASS_BITS) - 1)


def _word() -> Column:
    return F.shiftright(_place(), 6).cast("int")


def exact_copies(documents: DataFrame, text: str = "text", doc_id: str = "doc_id", all_digests: bool = False) -> DataFrame:
    """``doc_id, text_sha256, keep_id, group_size, kept``, one row per row of ``documents``.

    Of equal texts the row with the largest id stays: ``keep_id`` is its id and
    ``kept`` is true for it. NULL texts equal empty ones. Rows without an id stay
    only where no equal text has one. Rows that repeat both id and text share
    one result, so all of them are ``kept``. Other columns, whatever their
    names, play no part; a table without rows gives none.

    ``text_sha256`` is the digest of the folded text in hexadecimal. It is NULL
    for texts known to be unique without it, unless ``all_digests`` is set.
    """
    content = folded(F.col(text))
    texts = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).alias("length"),
        F.xxhash64(folded(F.substring(text, 1, BEGINNING))).alias("beginning"),
    )
    likely = F.coalesce(F.getbit("bits", _place().bitwiseAND(63).cast("int")) == 1, F.lit(False))
    digest = F.sha2(folded(F.col("text")), 256)
    digests = stage(
        texts.withColumn("word", _word())
        .join(F.broadcast(_likely_copies(texts)), "word", "left")
        .select("doc_id", likely.alias("likely"), (digest if all_digests else F.when(likely, digest)).alias("text_sha256")),
        "text-digests",
    )
    groups = stage(
        digests.filter("likely").groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1"),
        "equal-texts",
    )
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return digests.join(broadcast_if_small(groups), "text_sha256", "left").select(
        "doc_id",
        "text_sha256",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def without_exact_copies(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that stay, one for each different text, with all their columns as they are.

    It is the row with the largest id; of rows that repeat id and text, any one.
    """
    found = exact_copies(documents, text, doc_id).filter("group_size > 1").select("doc_id", "text_sha256", "kept")
    dropped = stage(found.filter("NOT kept").drop("kept").distinct(), "exact-copies")
    repeated = stage(
        found.filter("kept").groupBy("doc_id", "text_sha256").count().filter("count > 1").drop("count"), "repeated-rows"
    )
    digest = "digest"
    while digest in documents.columns:
        digest += "_"
    rows = documents.withColumn(digest, F.sha2(folded(documents[text]), 256))

    def same(others: DataFrame) -> Column:
        return rows[doc_id].eqNullSafe(others["doc_id"]) & (rows[digest] == others["text_sha256"])

    kept = rows.join(broadcast_if_small(dropped), same(dropped), "left_anti")
    once = kept.join(broadcast_if_small(repeated), same(repeated), "left_semi").dropDuplicates([doc_id, digest])
    return kept.join(broadcast_if_small(repeated), same(repeated), "left_anti").unionByName(once).drop(digest)
