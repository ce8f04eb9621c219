"""Groups of near-duplicate documents by fast similarity sketches, banding and exact comparison.

A document is the set of its word shingles. Its sketch has a fixed number of
coordinates. In each round every shingle is hashed to one coordinate and a
value; coordinates that are still empty take the smallest value they get. After
as many rounds as there are coordinates, each further round fills one
coordinate from all shingles, so every coordinate of a non-empty set is filled.
Two sketches agree in a coordinate with the probability of the sets' Jaccard
similarity, and the share of agreement is concentrated around it.

Coordinates are cut into bands. Documents with the same set count as one. Sets
that share a band are candidates, and each link is confirmed on the full sets.
A band that many sets share is not paired out: its sets are first compared with
one that shares the most bands, and only those left in another component are
compared with the rest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerqc.llm.sieve import build_sieve, passes
from ledgerqc.llm.words import distinct, mix, not_white_space, shingles, slices, split_words
from ledgerqc.operators.graph import component_labels
from ledgerqc.session import broadcast_if_small, stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
#: A pair at the least similarity misses all 40 bands of 5 with a probability of 1.3e-7.
BANDS = 40
BAND_ROWS = 5

_EMPTY = np.uint64(2**64 - 1)
# A sketch takes some twenty times the memory of the texts it is made from at once.
_SLICE_BYTES = 1 << 20


def sketch(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for each of the sets that lie end to end in ``hashes``."""
    rows = len(bounds) - 1
    filled = np.full(rows * size, _EMPTY)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    for turn in range(2 * size):
        if not len(hashes):
            break
        value = mix(hashes ^ mix(np.uint64([turn + 1])))
        if turn < size:
            place = ((value >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - size
        place = row * size + place
        free = filled[place] == _EMPTY
        np.minimum.at(filled, place[free], mix(value[free]) >> np.uint64(1))
        open_rows = (filled.reshape(rows, size) == _EMPTY).any(1)
        if not open_rows.all():
            kept = open_rows[row]
            hashes, row = hashes[kept], row[kept]
    return filled.reshape(rows, size)


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By slices: the texts' different shingles, their bounds, and a key for each set."""
    for part in slices(texts, _SLICE_BYTES):
        found, row = shingles(split_words(part, not_white_space()), words)
        found, bounds = distinct(found, row, len(part.offsets) - 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(1)))))
        keys = mix(sums[bounds[1:]] - sums[bounds[:-1]]) >> np.uint64(1)
        yield found, bounds, keys


def sketches(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Per text a struct: ``n_shingles``, ``set_key`` and the hashes ``bands``; without words the last two are NULL."""
    fields = [("n_shingles", pa.int64()), ("set_key", pa.int64()), ("bands", pa.list_(pa.int64()))]

    @arrow_udf("n_shingles bigint, set_key bigint, bands array<bigint>")
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for found, bounds, keys in _sets(texts, words):
                coordinates = sketch(found, bounds, BANDS * BAND_ROWS).reshape(len(keys), BANDS, BAND_ROWS)
                bands = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(keys), 1))
                for i in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(31) + coordinates[:, :, i])
                size, none = np.diff(bounds), np.diff(bounds) == 0
                lists = pa.FixedSizeListArray.from_arrays(pa.array((bands >> np.uint64(1)).ravel().view(np.int64)), BANDS)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(size), pa.array(keys.view(np.int64), mask=none), lists.cast(pa.list_(pa.int64()))],
                    fields=[pa.field(*f) for f in fields],
                ))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    return make(text)


def _contents(text: Column, words: int, bits: np.ndarray) -> Column:
    """``set_key`` and ``items`` of the texts whose set key passes the sieve, else NULL."""
    kind = pa.struct([("set_key", pa.int64()), ("items", pa.list_(pa.int64()))])

    @arrow_udf("struct<set_key: bigint, items: array<bigint>>")
    def list_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = []
            for found, bounds, keys in _sets(texts, words):
                wanted = passes(bits, keys) & (np.diff(bounds) > 0)
                size = np.where(wanted, np.diff(bounds), 0)
                items = pa.array(found[np.repeat(wanted, np.diff(bounds))].view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32()), items)
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(keys.view(np.int64)), lists], fields=list(kind), mask=pa.array(~wanted)
                ))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    return list_items(text)


def _compared(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs ``a, b`` with the sizes of their full sets, ``n_a`` and ``n_b``, and how much they have in common."""
    left = contents.select(F.col("set_key").alias("a"), F.col("items").alias("items_a"))
    right = contents.select(F.col("set_key").alias("b"), F.col("items").alias("items_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", F.size("items_a").alias("n_a"), F.size("items_b").alias("n_b"),
        F.size(F.array_intersect("items_a", "items_b")).alias("same"),
    )


def _similar(same: str, least_percent: int) -> Column:
    return 100 * F.col(same) >= least_percent * (F.col("n_a") + F.col("n_b") - F.col(same))


def near_duplicate_groups(
    documents: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    words: int = SHINGLE_WORDS,
    least_percent: int = LEAST_PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id, set_key, n_shingles, component_id``.

    ``component_id`` is the smallest id that a document reaches over links of at
    least ``least_percent`` percent Jaccard similarity, itself included. NULL
    and empty texts are linked with nothing. Rows that share an id are one
    node if their texts are alike; a row without an id takes its group's
    smallest id, or NULL if it has none.
    """
    sketched, labels = _linked_sets(documents, text, doc_id, words, least_percent)
    smallest = stage(
        sketched.join(broadcast_if_small(labels), "set_key")
        .groupBy("component")
        .agg(F.min("doc_id").alias("component_id")),
        "smallest-ids",
    )
    linked = stage(labels.join(broadcast_if_small(smallest), "component").drop("component"), "linked-sets")
    alone = stage(
        sketched.filter("set_key IS NOT NULL").groupBy("set_key")
        .agg(F.min("doc_id").alias("own_id"), F.count(F.lit(1)).alias("copies")).filter("copies > 1").drop("copies"),
        "copied-sets",
    )
    return (
        sketched.join(broadcast_if_small(linked), "set_key", "left")
        .join(broadcast_if_small(alone), "set_key", "left")
        .select("doc_id", "set_key", "n_shingles", F.coalesce("component_id", "own_id", "doc_id").alias("component_id"))
    )


def _linked_sets(
    documents: DataFrame, text: str, doc_id: str, words: int, least_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Every row's id, hash of the text and sketch; and ``set_key, component`` for the sets that have links."""
    sketched = stage(
        documents.select(
            F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"), sketches(F.col(text), words).alias("s")
        ).select("doc_id", "text_key", "s.*"),
        "sketches",
    )
    sets = sketched.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.any_value("bands").alias("bands"))
    members = stage(sets.select("set_key", F.explode("bands").alias("band")), "band-members")
    common = stage(members.groupBy("band").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1"), "common-bands")
    shared = stage(members.join(broadcast_if_small(common), "band"), "shared-bands")
    return sketched, _labelled(documents.select(F.col(text).alias("text")), shared, words, least_percent)


def _labelled(texts: DataFrame, shared: DataFrame, words: int, least_percent: int) -> DataFrame:
    """``set_key, component`` for the sets that have links."""
    contents = stage(
        # Not filtered before it is unpacked: Spark would make the contents twice, once for the filter.
        texts.select(F.inline(F.array(_contents(F.col("text"), words, build_sieve(shared, "set_key")))))
        .filter("set_key IS NOT NULL").groupBy("set_key").agg(F.any_value("items").alias("items")),
        "set-contents",
    )
    weight = stage(shared.groupBy("set_key").agg(F.sum("sets").alias("weight")), "band-weights")
    centres = stage(
        shared.join(broadcast_if_small(weight), "set_key")
        .groupBy("band").agg(F.max(F.struct("weight", "set_key"))["set_key"].alias("b")),
        "band-centres",
    )
    pairs = shared.join(broadcast_if_small(centres), "band").filter("set_key <> b")
    pairs = stage(pairs.select(F.col("set_key").alias("a"), "b").distinct(), "centre-pairs")
    compared = stage(_compared(pairs, contents), "compared-with-centre")
    links = compared.filter(_similar("same", least_percent)).select("a", "b")
    labels = stage(component_labels(links).withColumnRenamed("node", "set_key"), "centre-components")
    rest = stage(_open_pairs(compared, labels, contents, least_percent), "open-pairs")
    more = stage(_compared(rest, contents).filter(_similar("same", least_percent)).select("a", "b"), "more-links")
    if more.isEmpty():
        return labels
    return stage(component_labels(links.unionByName(more)).withColumnRenamed("node", "set_key"), "all-components")


def _open_pairs(compared: DataFrame, labels: DataFrame, contents: DataFrame, least_percent: int) -> DataFrame:
    """Pairs ``a, b`` with the same centre that are in different components and can be similar enough.

    One of each pair is outside the centre's component. What two sets have in
    common is partly in the centre, at most as much as either has in common
    with it, and partly beside it. If the first part can't be enough, they also
    share one of each set's rarest shingles that the centre lacks: with these in
    order of how many sets have them, it is among the first fifth of the set's
    size. So sets that only resemble the centre, or share one long passage
    beside it, are not paired.
    """
    named = labels.select(F.col("set_key").alias("a"), "component")
    mains = labels.select(F.col("set_key").alias("b"), F.col("component").alias("main"))
    placed = stage(
        compared.join(broadcast_if_small(named), "a", "left").join(broadcast_if_small(mains), "b", "left").select(
            F.col("b").alias("centre"), "a", F.col("n_a").alias("n"), "same", F.coalesce("component", "a").alias("component"),
            (F.coalesce("component", "a") == F.coalesce("main", "b")).alias("mainly"),
        ),
        "placed-sets",
    )
    divided = placed.groupBy("centre").agg(F.min("mainly").alias("whole"), F.count(F.lit(1)).alias("sets"))
    divided = stage(divided.filter("sets > 1 AND NOT whole").select("centre"), "divided-centres")
    placed = stage(placed.join(broadcast_if_small(divided), "centre", "left_semi"), "divided-sets")
    left = contents.select(F.col("set_key").alias("a"), F.col("items").alias("items_a"))
    right = contents.select(F.col("set_key").alias("centre"), F.col("items").alias("items_b"))
    beside = stage(
        placed.join(left, "a").join(right, "centre")
        .select(*placed.columns, F.explode(F.array_except("items_a", "items_b")).alias("item")),
        "shingles-beside-centre",
    )

    def paired(sets: DataFrame, on: list[str]) -> DataFrame:
        """Sets outside the centre's component with those of other components, if their sizes allow a link."""
        outside = sets.filter("NOT mainly").drop("mainly").withColumnsRenamed(
            {"n": "n_a", "same": "same_a", "component": "component_a", "left": "left_a"}
        )
        others = sets.withColumnsRenamed({"a": "b", "n": "n_b", "same": "same_b", "component": "component_b", "left": "left_b"})
        sizes = 100 * F.least("n_a", "n_b") >= least_percent * F.greatest("n_a", "n_b")
        once = F.col("mainly") | (F.col("a") < F.col("b"))
        return outside.join(others, on).filter((F.col("component_a") != F.col("component_b")) & sizes & once)

    in_centre = F.least("same_a", "same_b")
    alike = paired(placed, ["centre"]).withColumn("most", in_centre).filter(_similar("most", least_percent)).select("a", "b")
    frequent = stage(
        beside.groupBy("centre", "item").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1"), "frequent-beside-centre"
    )
    in_order = Window.partitionBy("centre", "a").orderBy(F.coalesce("sets", F.lit(1)), "item")
    rare = stage(
        beside.join(broadcast_if_small(frequent), ["centre", "item"], "left").withColumn("place", F.row_number().over(in_order))
        .filter(F.col("sets").isNotNull() & (100 * (F.col("place") - 1) <= (100 - least_percent) * F.col("n")))
        .withColumn("left", F.col("n") - F.col("same") - F.col("place") + 1).drop("sets", "place"),
        "rare-beside-centre",
    )
    # Behind the first rare shingle that two sets share, they have at most so many more in common.
    most = in_centre + F.least("left_a", "left_b")
    by_item = paired(rare, ["centre", "item"]).withColumn("most", most).filter(_similar("most", least_percent)).select("a", "b")
    return alike.unionByName(by_item).distinct()


def without_near_duplicates(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all columns.

    A document is told by its id and text together, so different texts that
    share an id, or have none, are judged apart. Of rows that share both, one
    stays. Rows with neither an id nor words all stay. Other columns keep their
    names and values, whatever they are called.
    """
    sketched, labels = _linked_sets(documents, text, doc_id, SHINGLE_WORDS, LEAST_PERCENT)
    found = stage(
        sketched.select("doc_id", "text_key", "set_key").join(broadcast_if_small(labels), "set_key", "left")
        .groupBy("doc_id", "text_key", F.coalesce("component", "set_key").alias("component"))
        .agg(F.count(F.lit(1)).alias("copies")),
        "documents-by-group",
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = stage(
        found.filter("component IS NOT NULL").groupBy("component")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("documents")).filter("documents > 1").drop("documents"),
        "first-documents",
    )
    key = ("doc_id", "text_key")
    dropped = stage(found.join(broadcast_if_small(first), "component").filter(place != F.col("first")).select(*key), "near-duplicates")
    repeated = stage(found.filter("copies > 1 AND (doc_id IS NOT NULL OR component IS NOT NULL)").select(*key), "repeated-rows")

    def same(others: DataFrame) -> Column:
        return documents[doc_id].eqNullSafe(others["doc_id"]) & (F.xxhash64(documents[text]) == others["text_key"])

    kept = documents.join(broadcast_if_small(dropped), same(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(broadcast_if_small(repeated), same(repeated), "left_semi").dropDuplicates([doc_id, text])
    return kept.join(broadcast_if_small(repeated), same(repeated), "left_anti").unionByName(once)
