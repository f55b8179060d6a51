"""A table of a million bytes that tells tasks which rows can't be wanted.

It has one bit per value of a hash, whatever the number of wanted values: no wanted row is ever
missed, and a join settles the rest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEMBER_BITS = 1 << 23


def member_table(wanted: DataFrame, hashed: Column) -> np.ndarray:
    """The table for the rows of ``wanted``, by a column of 64-bit hashes."""
    words = (wanted.select(F.pmod(hashed, F.lit(MEMBER_BITS)).alias("bit"))
             .groupBy((F.col("bit") / 64).cast("bigint").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow())
    table = np.zeros(MEMBER_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def members(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be wanted."""
    bits = hashes.view(np.uint64) & np.uint64(MEMBER_BITS - 1)
    return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
