"""Log probability of documents under a word model with deleted interpolation.

The model mixes three maximum-likelihood estimates: a word after the word before it, a word alone, and any word alike. The
weights depend on how often the word before was seen. They are learned by expectation-maximisation in which each counted
occurrence is held out in turn: its own count is taken off first.

All words and all pairs of neighbours are counted, over all training texts. To score a text, its counts have to come back
to it. So texts are dealt into groups, and each group asks once for the count of each word and pair that it holds. The
questions go out sorted by hash and packed, many to a row, and the answers come back in the same order without the hashes.
The group then finds its words and pairs again in its texts, so nothing is joined word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .documents import read_documents
from .words import window_hashes, word_hashes

#: Bytes of text in a group, about; a task holds one group at a time. Words and pairs are counted in as many groups.
GROUP_BYTES = 4 << 20
#: Texts whose counts are looked at together.
TEXTS = 500
#: Stands for a text's end, which also comes before its first word.
END = np.uint64(0)
#: Estimates are rounded to this many steps per doubling while the weights are learned.
LEVELS = 4
#: Groups of words by how often they were seen; each has weights of its own and spans a factor of four.
BUCKETS = 32
PASSES = 60


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training; about one in seven is."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 7 == 2


def tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, each text's end after them, and where each text begins (one entry more than texts)."""
    words, begin = word_hashes(texts["text"].combine_chunks(), fold_case=True)
    return np.insert(words, begin[1:], END), begin + np.arange(len(begin))


def with_word_before(words: np.ndarray) -> np.ndarray:
    """A hash of each token together with the one before it."""
    return window_hashes(np.insert(words, 0, END), 2)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, none below 0, in as few bytes each as the greatest needs; the first byte says how many. All highest bytes
    come first, then the next ones, and so on, which compresses well if the numbers are sorted or mostly small."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return bytes([width]) + numbers.view(np.uint8).reshape(-1, 8).T[:width][::-1].tobytes()


def packed_size(packed: list[bytes]) -> np.ndarray:
    """How many numbers each pack holds."""
    return np.array([(len(x) - 1) // x[0] for x in packed], np.int64)


def unpack(packed: list[bytes], kind: type = np.int64) -> np.ndarray:
    """The numbers of all packs in turn."""
    ends = np.cumsum(packed_size(packed))
    numbers = np.zeros((ends[-1], 8), np.uint8)
    for x, begin, end in zip(packed, [0, *ends], ends):
        numbers[begin:end, : x[0]] = np.frombuffer(x, np.uint8, offset=1).reshape(x[0], -1)[::-1].T
    return numbers.view(kind).reshape(-1)


def grouped(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add the number of each text's group, which depends on the row alone, and say how many groups there are."""
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    groups = max(1, min(rows, (size or 0) // max(GROUP_BYTES, 1)))
    return docs.withColumn("texts", F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups))), groups


def questions(docs: DataFrame, groups: int) -> DataFrame:
    """``texts, pairs, part, grams, n``: the words, or pairs, of each group of texts, and how often they come in its training
    texts. ``part`` says in which group they are counted."""

    def ask(texts: pa.Table) -> pa.Table:
        words, begin = tokens(texts)
        learned = np.repeat(~texts["held_out"].to_numpy().astype(bool), np.diff(begin))
        rows = []
        for pairs, grams in ((False, words), (True, with_word_before(words))):
            found, at = np.unique(grams, return_inverse=True)
            n = np.bincount(at, learned, len(found)).astype(np.int64)
            parts, first = np.unique((found >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32), return_index=True)
            for part, i, j in zip(parts.tolist(), first, [*first[1:], len(found)]):
                rows.append((texts["texts"][0].as_py(), pairs, part, pack(found[i:j]), pack(n[i:j])))
        return pa.table([*map(pa.array, zip(*rows))], ["texts", "pairs", "part", "grams", "n"])

    return docs.groupBy("texts").applyInArrow(ask, "texts long, pairs boolean, part long, grams binary, n binary")


def answers(asked: DataFrame) -> DataFrame:
    """``texts, pairs, part, counts, total, distinct``: the count of each gram over all training texts, in the order asked. The
    sums of ``total`` and ``distinct`` are the number of tokens and of different ones in training."""

    def count(rows: pa.Table) -> pa.Table:
        packs = rows["n"].to_pylist()
        n, ends = unpack(packs), np.cumsum(packed_size(packs))
        found, at = np.unique(unpack(rows["grams"].to_pylist(), np.uint64), return_inverse=True)
        sums = np.bincount(at, n, len(found)).astype(np.int64)
        counts = [pack(x) for x in np.split(sums[at], ends[:-1])]
        distinct = np.zeros(len(packs), np.int64)
        distinct[0] = np.count_nonzero(sums)
        columns = [*(rows[c] for c in ("texts", "pairs", "part")), counts, np.add.reduceat(n, ends - np.diff(ends, prepend=0)), distinct]
        return pa.table(columns, ["texts", "pairs", "part", "counts", "total", "distinct"])

    schema = "texts long, pairs boolean, part long, counts binary, total long, distinct long"
    return asked.groupBy("pairs", "part").applyInArrow(count, schema)


def with_counts(docs: DataFrame, told: DataFrame) -> DataFrame:
    """``doc_id, held_out, own, both``: for each token of a text its count and that of the pair it ends, packed."""

    def look_up(texts: pa.Table, told: pa.Table) -> pa.Table:
        words, begin = tokens(texts)
        told, columns = told.sort_by("part"), [texts["doc_id"], texts["held_out"]]
        for pairs, grams in ((False, words), (True, with_word_before(words))):
            counts = unpack(told.filter(pc.equal(told["pairs"], pairs))["counts"].to_pylist())
            _, at = np.unique(grams, return_inverse=True)
            columns.append([pack(x) for x in np.split(counts[at], begin[1:-1])])
        return pa.table(columns, ["doc_id", "held_out", "own", "both"])

    found = docs.groupBy("texts").cogroup(told.select("texts", "pairs", "part", "counts").groupBy("texts"))
    return found.applyInArrow(look_up, "doc_id long, held_out boolean, own binary, both binary")


class Model:
    """Totals and mixture weights. A token is described by three counts: its own, that of the word before it, and that of
    both together."""

    def __init__(self, total: int, distinct: int):
        self.total, self.distinct = total, distinct
        self.weights = np.full((3, BUCKETS), 1 / 3)

    @staticmethod
    def bucket(before: np.ndarray) -> np.ndarray:
        return np.minimum(np.log2(before + 1) / 2, BUCKETS - 1).astype(np.int64)

    def cells(self, own: np.ndarray, before: np.ndarray, both: np.ndarray) -> np.ndarray:
        """Bucket and rounded estimates of training tokens, each without its own occurrence, as one number."""
        level = lambda x: np.where(x > 0, 1 + np.rint(-LEVELS * np.log2(np.maximum(x, 1e-300))), 0).astype(np.int64)
        pair, alone = (both - 1) / np.maximum(before - 1, 1), (own - 1) / max(self.total - 1, 1)
        return (self.bucket(before) << 20) + (level(pair) << 10) + level(alone)

    def learn(self, cells: np.ndarray, n: np.ndarray) -> None:
        """Set the weights from the cells of all training tokens and how many tokens each has."""
        bucket, levels = cells >> 20, np.stack([cells >> 10 & 1023, cells & 1023])
        estimates = np.where(levels > 0, 2.0 ** ((1 - levels) / LEVELS), 0)
        estimates = np.vstack([estimates, np.full(len(cells), 1 / (self.distinct + 1))])
        for _ in range(PASSES):
            share = self.weights[:, bucket] * estimates
            share *= n / share.sum(0)
            sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in share]) + 1e-3
            self.weights = sums / sums.sum(0)

    def probability(self, own: np.ndarray, before: np.ndarray, both: np.ndarray) -> np.ndarray:
        pair, alone, any_ = self.weights[:, self.bucket(before)]
        # nothing follows a word that was never seen, so the other estimates share the weight
        pair, rest = np.where(before > 0, pair, 0), np.where(before > 0, 1, 1 - pair)
        return pair * both / np.maximum(before, 1) + (alone * own / max(self.total, 1) + any_ / (self.distinct + 1)) / rest

    def single(self, own: np.ndarray) -> np.ndarray:
        """Probability by single words, with one added to each count."""
        return (own + 1) / (self.total + self.distinct + 1)


def some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, tuple[np.ndarray, ...]]]:
    """Some texts at a time, with the counts of all their tokens: own, of the word before, and of both together."""
    for part in (batch.slice(at, TEXTS) for batch in batches for at in range(0, batch.num_rows, TEXTS)):
        own, both = (unpack(part.column(name).to_pylist()) for name in ("own", "both"))
        # each text's end comes before the next one's first word, and all ends have the same count
        yield part, (own, np.roll(own, 1), both)


class Corpus:
    """Documents with the counts of all their tokens."""

    def __init__(self, docs: DataFrame):
        """``docs`` has ``doc_id, text, held_out``."""
        docs, groups = grouped(docs)
        told = cut_lineage(answers(questions(docs, groups)), "counts", free_shuffles=True)
        self.total, self.distinct = (x or 0 for x in told.where("not pairs").agg(F.sum("total"), F.sum("distinct")).first())
        self.texts = cut_lineage(with_counts(docs, told), "texts", free_shuffles=True)

    def train(self) -> Model:
        """Learn the weights from all tokens of the training texts."""
        model = Model(self.total, self.distinct)

        def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, counts in some_texts(batches):
                found, n = np.unique(model.cells(*counts), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["cell", "n"])

        found = self.texts.where("not held_out").select("own", "both").mapInArrow(cells, "cell long, n long")
        found = found.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        model.learn(found["cell"].to_numpy().astype(np.int64), found["n"].to_numpy().astype(np.int64))
        return model

    def score(self, model: Model) -> DataFrame:
        """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row."""
        names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, (own, before, both) in some_texts(batches):
                size = packed_size(part.column("own").to_pylist())
                begin = np.cumsum(size) - size
                known = np.add.reduceat((own > 0).astype(np.int64), begin)
                logs = [np.add.reduceat(np.log10(p), begin) for p in (model.single(own), model.probability(own, before, both))]
                columns = [size, known, np.full(len(size), model.total), *logs]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), *map(pa.array, columns)], names)

        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
        return self.texts.mapInArrow(scores, schema)


def score(docs: DataFrame) -> DataFrame:
    """Learn from the documents whose ``held_out`` is false and score all of them.

    Scores are log10 probabilities of the whole text and its end. ``base_score`` is that of single words with one added to
    each count. A NULL text has the end alone. ``docs`` has ``doc_id, text, held_out``; other columns are left out.
    """
    corpus = Corpus(docs.select("doc_id", "text", "held_out"))
    return corpus.score(corpus.train())


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on six sevenths of the documents and score all of them."""
    return score(read_documents(spark, base_dir).withColumn("held_out", held_out()))
