"""A bit table that says which 48-bit hashes may be in a set, for filtering rows before a shuffle.

The table has a fixed size whatever the set's, so it can go to every task. A
hash that is in the set always passes. Others pass rarely while the set is
small against the table, and a join settles them later.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: 2**24 bits: 2 MB, collected as at most 262,144 rows.
SLOT_BITS = 24


def build_sieve(hashes: DataFrame, column: str) -> np.ndarray:
    """The bits for the values of a bigint column; NULLs count for nothing."""
    slot = F.col(column).bitwiseAND((1 << SLOT_BITS) - 1)
    words = (
        hashes.filter(F.col(column).isNotNull())
        .select(F.shiftright(slot, 6).cast("int").alias("word"), slot.bitwiseAND(63).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or(_one_bit()).alias("bits"))
        .toArrow()
    )
    bits = np.zeros(1 << (SLOT_BITS - 6), dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint8)


def _one_bit() -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("bit"))


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that may be in the set."""
    slot = hashes & np.uint64((1 << SLOT_BITS) - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
