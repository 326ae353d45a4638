"""Draw the documents of a corpus that are most like a target text collection.

Runs of one to three words are hashed into buckets. How much more often a bucket comes in the target than in the
corpus is its gain, and a document's weight is the sum of the gains of its runs. Noise that depends on the
document alone turns the highest scores into a sample without replacement, drawn in proportion to the weights.

The lowest score drawn is found without sorting the corpus: each partition reports the median of the scores
that are still in question, and the median of these, weighted by their numbers, rules out at least a quarter
of them. Only the drawn documents are sorted.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import cut_lineage, table_path
from .documents import read_documents
from .sharding import numbered
from .words import slices

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Texts are read in pieces of about this many bytes.
PIECE_BYTES = 1 << 20
#: ASCII other than letters and digits parts words; A-Z count as a-z.
_FOLDED = bytes(
    k + 32 if 65 <= k <= 90 else k if k >= 128 or chr(k).isalnum() else 32 for k in range(256)
)
_GAP = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
COLUMNS = ["n_words", "n_features", "weight", "score", "rank"]


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in pieces, so that a very long text needs no more memory than a short one."""
    at = 0
    while at < len(text):
        end = at + PIECE_BYTES
        if end < len(text):  # go on to the end of a word
            gap = _GAP.search(text, end)
            end = gap.start() if gap else len(text)
        yield text[at:end].translate(_FOLDED).split()
        at = end


def text_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Per piece of a text its number of words and the bucket of each run of one to three words that ends in it."""
    before: list[bytes] = []
    for new in word_pieces(text):
        words = before + new
        spaced = [b" " + w for w in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, spaced[1:], ones))  # the checksum of a run goes on from that of its beginning
        threes = list(map(crc32, spaced[2:], twos))
        known = len(before)
        found = ones[known:] + twos[max(known - 1, 0) :] + threes[max(known - 2, 0) :]
        yield len(new), np.fromiter(found, np.int64, len(found)) % BUCKETS
        before = words[-2:]


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                for value in part.column(text).cast(pa.large_binary()):
                    for _, found in text_buckets(value.as_py() or b""):
                        counts += np.bincount(found, minlength=BUCKETS)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["bucket", "n"])

    found = texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # as many rows as buckets at most
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, one added to each count."""
    all_corpus, all_target = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    ratios = ((t + 1.0) * all_corpus / ((s + 1.0) * all_target) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel variable that seed and document decide."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", seed: int = 42) -> DataFrame:
    """Add ``n_words, n_features, weight, score`` to all rows; columns that have these names already are replaced."""
    added = COLUMNS[:-1]
    others = [f for f in docs.schema.fields if f.name.lower() not in added]
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in (part for whole in batches for part in slices(whole, text)):
            out = []
            for doc_id, value in zip(batch.column("doc_id").to_pylist(), batch.column(text).cast(pa.large_binary())):
                words = features = weight = 0
                for n, found in text_buckets(value.as_py() or b""):
                    words, features, weight = words + n, features + len(found), weight + int(gain[found].sum())
                out.append((words, features, weight, weight + noise(doc_id, seed)))
            columns = np.array(out, np.int64).reshape(-1, len(added)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + [pa.array(c) for c in columns],
                [f.name for f in others] + added,
            )

    return docs.select(*[f.name for f in others]).mapInArrow(
        run, StructType([*others, *[StructField(name, LongType()) for name in added]])
    )


Key = tuple[int, int]
#: These lie before and after all keys.
FIRST, LAST = (-(1 << 63), -(1 << 63)), ((1 << 63) - 1, (1 << 63) - 1)
#: So few keys are sorted at once.
FEW = 1000


def partition_medians(keys: DataFrame, low: Key, pivot: Key, high: Key) -> list[tuple[int, int, Key]]:
    """Number and median of each partition's keys between ``low`` and the pivot (side 0), at the pivot (1), and
    between it and ``high`` (2)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: tuple[list, ...] = ([], [], [])
        for batch in batches:
            a, b = (batch.column(k).to_numpy() for k in range(2))
            below = lambda key: (a < key[0]) | ((a == key[0]) & (b < key[1]))
            same = (a == pivot[0]) & (b == pivot[1])
            inside = below(high) & ~below(low) & ((a != low[0]) | (b != low[1]))
            for side, rows in zip(sides, (inside & below(pivot), same, inside & ~below(pivot) & ~same)):
                side.append(np.stack([a[rows], b[rows]]))
        out = []
        for side, parts in enumerate(sides):
            a, b = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
            if len(a):
                middle = np.lexsort((b, a))[(len(a) - 1) // 2]
                out.append((side, len(a), int(a[middle]), int(b[middle])))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["side", "n", "a", "b"])

    return [(r[0], r[1], (r[2], r[3])) for r in keys.mapInArrow(run, "side long, n long, a long, b long").collect()]


def weighted_median(medians: list[tuple[int, Key]]) -> Key:
    """The first key at which half of the total weight is reached."""
    half, passed = sum(n for n, _ in medians) / 2, 0
    for n, key in sorted(medians, key=lambda m: m[1]):
        passed += n
        if passed >= half:
            return key
    raise ValueError("there are no keys")


def nth_key(keys: DataFrame, n: int, few: int = FEW) -> Key:
    """The ``n``-th smallest row, counted from 1, of a table of two long columns without NULLs.

    Each pass reads the table once, counts the keys on both sides of the pivot and already takes the medians of
    either side, from which the next pivot follows. The driver gets three rows per partition.
    """
    low, pivot, high = FIRST, FIRST, LAST
    while True:
        found = partition_medians(keys, low, pivot, high)
        before, same = (sum(size for side, size, _ in found if side == k) for k in (0, 1))
        if before < n <= before + same:
            return pivot
        if n <= before:
            side, high = 0, pivot
        else:
            side, low, n = 2, pivot, n - before - same
        medians = [(size, key) for k, size, key in found if k == side]
        if sum(size for size, _ in medians) <= few:
            a, b = (F.col(c) for c in keys.columns)
            after = (a > low[0]) | ((a == low[0]) & (b > low[1]))
            return sorted(map(tuple, keys.where(after & ((a < high[0]) | ((a == high[0]) & (b < high[1])))).collect()))[n - 1]
        pivot = weighted_median(medians)


def draw(scored: DataFrame, n: int) -> DataFrame:
    """Add ``rank`` to a stored table: 1 for the highest score up to ``n``, NULL for all rows beyond.

    Only documents of at least ``LEAST_WORDS`` words have a rank. Equal scores go by the smaller ``doc_id``, rows
    without one last. Repeated rows count each.
    """
    none = F.lit(None).cast("long").alias("rank")
    if n <= 0:
        return scored.select("*", none)
    enough = F.col("n_words") >= LEAST_WORDS
    before, id_ = -F.col("score"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST[1] - 1))
    a, b = nth_key(scored.where(enough).select(before.alias("before"), id_.alias("id")), n)
    within = enough & ((before < a) | ((before == a) & (id_ <= b)))
    packed = scored.where(within).select(F.struct("*").alias("row"), before.alias("before"), id_.alias("id"))
    ranked, _ = numbered(packed, "before", "id")
    rank = F.when(F.col("row_number") < n, F.col("row_number") + 1).cast("long").alias("rank")
    return ranked.select("row.*", rank).union(scored.where(~within).select("*", none))


def resample(docs: DataFrame, target: DataFrame, percent: int, text: str = "text", seed: int = 42,
             keep_text: bool = True) -> DataFrame:
    """Draw ``percent`` of the documents of at least 20 words so that they resemble the texts of ``target``.

    Returns every row with ``n_words, n_features, weight, score, rank``; ``rank`` is NULL where the document isn't
    drawn. A NULL text has no words. Repeated rows count each. Other columns stay as they are, unless they have
    one of these five names.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = weigh(docs.drop(*[c for c in docs.columns if c.lower() == "rank"]), gains, text, seed)
    scored = cut_lineage(scored if keep_text else scored.drop(text), "weights")
    return draw(scored, percent * scored.where(F.col("n_words") >= LEAST_WORDS).count() // 100)


def document_resampling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw five in a hundred documents, those most like the benchmark texts."""
    target = spark.read.parquet(table_path(base_dir, "benchmark"))
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return resample(docs, target, percent=5, keep_text=False).select("doc_id", "n_features", "weight", "score", "rank")
