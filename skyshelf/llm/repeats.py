"""Removal of passages that occur earlier, in the same document or another one.

Texts are parsed by recompression: rounds name pairs of neighbouring symbols by their content, where the
side of a pair that a symbol may take follows from its name. Equal passages so get equal symbols except
near their borders, in every task and without a shared dictionary of names. In each window of words the
symbol of lowest name is its mark. Marks that occur once rule out their windows; only windows whose mark
is shared are compared, by the hash of all their words.

The first occurrences of windows are found by an aggregation and sent back to their documents. A
document's shared windows that are not first ones are removed. So no group of equal windows is ever
gathered, however large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import read_documents, text_or_empty
from .membership import hash_filter, passes
from .words import mix, slices, window_hashes, word_hashes

#: Consecutive words that make a repeat.
WINDOW = 20
ROUNDS = 2
#: Words at either end of a window that text outside it can change the parse of: 1 in the first round, 2 in the second.
LOOSE = 3
#: A symbol of the last round covers up to four words, which must end before the loose words.
SPREAD = WINDOW - 2 * LOOSE - 2**ROUNDS + 1


def symbols(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the symbols that the words are joined to, and the word each begins at."""
    names, begin = words, np.arange(len(words))
    for turn in range(ROUNDS):
        right = (mix(names + np.uint64(turn + 1)) & np.uint64(1)).astype(bool)
        pair = ~right[:-1] & right[1:] & (text[begin[:-1]] == text[begin[1:]])
        joined = names.copy()
        joined[:-1][pair] = mix(names[:-1][pair] * np.uint64(0xD6E8FEB86659FD93) + names[1:][pair])
        stay = np.ones(len(names), bool)
        stay[1:] = ~pair
        names, begin = joined[stay], begin[stay]
    return names, begin


def _lowest(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` entries."""
    width = 1
    while width * 2 <= size:
        x, width = pick(x[:-width], x[width:]), width * 2
    return pick(x[: len(x) - (size - width)], x[size - width :]) if size > width else x


def marks(words: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that are the mark of a window, with a hash of the words that all its windows share."""
    counts = np.diff(begin)
    if len(words) < WINDOW or counts.max() < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(counts)), counts)
    names, at = symbols(words, text)
    value = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    value[at] = mix(names) | np.uint64(1)
    # lowest[s]: over the places LOOSE to LOOSE + SPREAD - 1 of the window from word s
    lowest = _lowest(value[LOOSE : len(words) - (WINDOW - LOOSE - SPREAD)], SPREAD, np.minimum)
    lowest[text[: len(lowest)] != text[WINDOW - 1 :]] = 0
    around = np.concatenate([np.zeros(SPREAD - 1, np.uint64), lowest, np.zeros(SPREAD - 1, np.uint64)])
    found = np.flatnonzero(_lowest(around, SPREAD, np.maximum) == value[LOOSE : LOOSE + len(lowest) + SPREAD - 1]) + LOOSE
    # every window of a mark covers the words from LOOSE before it to WINDOW - LOOSE - SPREAD after it
    shared = window_hashes(words, WINDOW - SPREAD + 1)
    return found, shared[found - LOOSE]


def shared_windows(words: np.ndarray, begin: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """First words of the windows whose mark's hash passes the filter."""
    found, hashes = marks(words, begin)
    found = found[passes(repeated, hashes)]
    starts = np.zeros(len(words) + 1, np.int64)
    np.add.at(starts, np.maximum(found - LOOSE - SPREAD + 1, 0), 1)
    np.add.at(starts, found - LOOSE + 1, -1)
    inside = np.flatnonzero(np.cumsum(starts)[:-1] > 0)
    inside = inside[inside + WINDOW <= len(words)]
    text = np.searchsorted(begin, inside, "right")
    return inside[text == np.searchsorted(begin, inside + WINDOW - 1, "right")]


def first_windows(docs: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``doc_id, _text, starts``: each document's windows that occur nowhere earlier, among those with a
    shared mark; and the filter of shared marks, which tells which windows these are."""

    def mark_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, counts = np.unique(marks(*word_hashes(batch.column("text")))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(counts > 1)], ["mark", "again"])

    seen = docs.select("text").mapInArrow(mark_hashes, "mark long, again boolean")
    seen = seen.groupBy("mark").agg((F.max("again") | (F.count("*") > 1)).alias("again")).where("again")
    repeated = hash_filter(seen, "mark")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words, begin = word_hashes(batch.column("text"))
            at = shared_windows(words, begin, repeated.value)
            row = np.searchsorted(begin, at, "right") - 1
            hashes = window_hashes(words, WINDOW)[at] if len(at) else np.zeros(0, np.uint64)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.astype(np.int64)), batch.column("doc_id").take(take), batch.column("_text").take(take),
                 pa.array((at - begin[row]).astype(np.int32))],
                ["window", "doc_id", "_text", "start"],
            )

    found = docs.mapInArrow(windows, "window long, doc_id long, _text int, start int")
    # rows without an id count as later than all others
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "start", "_text")
    first = found.groupBy("window").agg(F.min(order).alias("first")).select("first.*")
    return first.groupBy("doc_id", "_text").agg(F.collect_list("start").alias("starts")), repeated


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word covered by a window of 20 words that occurs earlier.

    Returns ``doc_id, n_words, n_removed`` and ``kept``, the words left, joined by one space. Earlier means
    a smaller ``doc_id``, or an earlier start in the same document. Rows that are alike in id and text get
    the same result; a NULL text has no words. Other columns are left out.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"), F.hash(text_or_empty()).alias("_text"))
    first, repeated = first_windows(rows)
    first = first.select(F.col("doc_id").alias("_id"), F.col("_text").alias("_key"), "starts")
    joined = rows.join(first, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text")
            words, begin = word_hashes(texts)
            later = np.zeros(len(words) + 1, bool)
            later[shared_windows(words, begin, repeated.value)] = True
            starts = batch.column("starts")
            sizes = starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            later[starts.flatten().to_numpy() + np.repeat(begin[:-1], sizes)] = False
            edges = np.zeros(len(words) + WINDOW + 1, np.int64)
            at = np.flatnonzero(later)
            edges[at] += 1
            edges[at + WINDOW] -= 1
            gone = np.cumsum(edges)[: len(words)] > 0
            kept = []
            for k, text in enumerate(texts.to_pylist()):
                own = gone[begin[k] : begin[k + 1]]
                kept.append(b" ".join([w for w, g in zip(text.encode().split(), own.tolist()) if not g]))
            counts = np.diff(begin)
            removed = np.diff(np.append(0, np.cumsum(gone))[begin]) if len(words) else counts
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(removed), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return joined.select("doc_id", "text", "starts").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count the repeated words of every document and digest what is left of it."""
    kept = without_repeats(read_documents(spark, base_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
