"""Joins of a wide table with the few of its keys that matter.

Without a filter such a join shuffles every wide row, also those that match
nothing. A bitmap of hashed keys has a fixed size however many keys there are;
it drops most other rows where they are read, and the join drops the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerqc.session import broadcast_if_small

# 2^27 bits, 16 MB in all, in pieces of the 2^15 bits that Spark's bitmaps have.
_BITS, _PIECE_BITS = 27, 15


def _piece_and_bit(key: str) -> tuple[Column, Column]:
    place = F.xxhash64(F.col(f"`{key}`")).bitwiseAND(F.lit((1 << _BITS) - 1))
    return F.shiftright(place, _PIECE_BITS), place.bitwiseAND(F.lit((1 << _PIECE_BITS) - 1))


def _looked_up(df: DataFrame, keys: DataFrame, key: str, how: str) -> tuple[DataFrame, Column]:
    """``df`` with the piece of the bitmap of ``keys`` for each row, and whether the row's bit is set there."""
    piece, bit = _piece_and_bit(key)
    pieces = keys.select(piece.alias("_piece"), bit.alias("_bit")).groupBy("_piece").agg(
        F.bitmap_construct_agg("_bit").alias("_bits")
    )
    byte = F.substring("_bits", F.shiftright(bit, 3).cast("int") + 1, 1)
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return df.withColumn("_piece", piece).join(F.broadcast(pieces), on="_piece", how=how), is_set


def probably_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose key is in ``keys``, and a small share of the others; no row is shuffled."""
    rows, is_set = _looked_up(df, keys, key, "inner")
    return rows.filter(is_set).select(*[F.col(f"`{c}`") for c in df.columns])


def surely_not_among(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` that ``probably_among`` leaves out."""
    rows, is_set = _looked_up(df, keys, key, "left")
    return rows.filter(~F.coalesce(is_set, F.lit(False))).select(*[F.col(f"`{c}`") for c in df.columns])


def join_few_keys(df: DataFrame, keys: DataFrame, key: str, on: list[str] | None = None, how: str = "inner") -> DataFrame:
    """``df`` joined with ``keys`` by ``on`` (``key`` if not given), where ``keys`` is cheap to read twice."""
    few = broadcast_if_small(keys)
    return (df if few is not keys else probably_among(df, keys, key)).join(few, on=on or [key], how=how)
