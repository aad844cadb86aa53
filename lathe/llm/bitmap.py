"""A set of 64-bit keys as a bitmap of fixed size, for use in Python workers.

A key that is in the set is always found; one that isn't may be found too, the
likelier the fuller the bitmap is.  So it may only save work, and its users
check what it lets through.  The size is the same for any number of keys,
which is why every worker can hold a copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
_BLOCK = 1 << 15  # bits in one value of Spark's bitmap functions


def broadcast_keys(keys: DataFrame, key: Column) -> Broadcast:
    """The keys as a broadcast bitmap; NULL keys are left out."""
    bit = F.pmod(key, F.lit(BITS)) + 1
    blocks = (
        keys.where(key.isNotNull())
        .groupBy(F.bitmap_bucket_number(bit).alias("block"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    )
    whole = np.zeros(BITS // 8, np.uint8)
    for block, bits in blocks.toLocalIterator():
        at = (block - 1) * _BLOCK // 8
        whole[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(whole)


def contains(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned keys may be in the set."""
    bit = keys.view(np.int64) % BITS
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def may_be_in(bitmap: Broadcast, key: Column) -> Column:
    """Whether a row's key may be in the set; drops most other rows before a join shuffles them."""

    @F.pandas_udf("boolean")
    def known(keys: pd.Series) -> pd.Series:
        return pd.Series(contains(bitmap.value, keys.to_numpy().view(np.uint64)))

    return known(key)
