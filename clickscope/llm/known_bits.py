"""Which hashes are known, as a table of bits whose size does not grow with their number.

A task can skip most of what has no partner before it is shuffled. Unknown hashes may share a
bit with known ones, the more of these there are; that costs time and never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 27


def known_bits(hashes: DataFrame, column: str) -> Broadcast:
    """A bit for each value of a column of 64-bit hashes."""
    slot = F.shiftrightunsigned(column, 64 - _BITS)
    words = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned({column}, {64 - _BITS}) & 63 AS INT))")).alias("bits")).toArrow()
    table = np.zeros(1 << _BITS - 6, np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(table)


def may_be_known(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are not known for certain."""
    slot = hashes >> np.uint64(64 - _BITS)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
