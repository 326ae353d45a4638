"""A filter of fixed size for sets of hashes that grow with the data."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, whatever the number of hashes.
BITS = 1 << 26
_CHUNK_BITS = 1 << 15


def hash_filter(hashes: DataFrame, column: str) -> Broadcast:
    """Send all executors a bitmap in which the bit of every hash in ``column`` is set.

    A hash that is not in the column passes too when it shares a bit, so callers must stay right with
    rows that pass by chance. The more hashes, the more pass; none is ever lost.
    """
    bit = F.col(column).bitwiseAND(BITS - 1) + 1
    chunks = hashes.groupBy(F.bitmap_bucket_number(bit).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    bitmap = np.zeros((BITS // _CHUNK_BITS, _CHUNK_BITS // 8), np.uint8)
    for chunk, bits in chunks.toLocalIterator():
        bitmap[chunk - 1] = np.frombuffer(bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.reshape(-1))


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    bit = hashes.astype(np.uint64) & np.uint64(BITS - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
