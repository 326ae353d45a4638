"""A reproducible shuffle of documents into shards, computed from row numbers.

Rows are numbered in the order of ``doc_id``. A Feistel network permutes these numbers; numbers that
leave the range are permuted again until they fall into it (cycle walking). Shard and slot follow
from the permuted number, so any worker can compute where a row went, or which row a place holds,
without a list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .documents import read_documents, text_key, text_or_empty
from .words import mix

ROUNDS = 6
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def permute(numbers: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Map each of the numbers 0 to ``n - 1`` to another one of them, one to one; ``inverse`` maps back."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    out = np.array(numbers, dtype=np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        if inverse:
            for key in keys[::-1]:
                left, right = right ^ (mix(left + key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right + key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def numbered(rows: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Add ``row_number`` from 0 in the order of the given columns, and return the number of rows.

    Rows are sorted in ranges; only the size of each range comes to the driver.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = cut_lineage(ranged.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    sizes = {r[0]: r[1] for r in ranged.groupBy(part).count().collect()}
    before = np.zeros(max(sizes, default=0) + 2, np.int64)
    for k, size in sizes.items():
        before[k + 1] = size
    before = np.cumsum(before)

    @F.pandas_udf("long")
    def first_number(part: pd.Series) -> pd.Series:
        return pd.Series(before[part.to_numpy()])

    return ranged.withColumn("row_number", first_number(part) + place).drop("_at"), int(before[-1])


def assign_shards(rows: DataFrame, n_rows: int, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows that carry ``row_number``; shard sizes differ by one row at most."""

    @F.pandas_udf("long")
    def permuted(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n_rows, seed))

    placed = rows.withColumn("_place", permuted("row_number"))
    return placed.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.expr(f"_place div {shards}")}
    ).drop("_place")


def document_shards(spark: SparkSession, base_dir: str, shards: int = 40, seed: int = 20) -> DataFrame:
    """Place every document in one of ``shards`` shards of equal row counts.

    A NULL text has size 16 and the checksum of an empty one. Rows with a repeated or NULL ``doc_id``
    are rows of their own. ``grown_shard`` is NULL: another shard count deals all rows anew.
    """
    text = text_or_empty()
    narrow = read_documents(spark, base_dir).select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_key().alias("_text"),
    )
    rows, n = numbered(narrow, "doc_id", "_text")
    placed = assign_shards(rows, n, shards, seed)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
