"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Tokens of both sides that end at the same byte of a document close a group. Two tokens whose bytes overlap are
linked. All of this is done on whole Arrow columns: the flattened ids, the document that each belongs to, and the
running sums of their lengths. A full join of both sides on the document and the end of each token, put in order,
has one row per link: where only one side ends, the other side's token is the next one that does.

How many documents hold a pair of linked ids is counted per task first. The counts come back to the documents:
the most frequent pairs, whose number has a fixed bound, travel to all tasks, the others are joined.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from ..session import cut_lineage
from . import byte_pairs, sentence_pieces
from .documents import free_name, read_documents
from .sentence_pieces import bytes_of
from .words import slices

#: Tokens of one side that are aligned at once, unless one document alone has more.
SLICE_TOKENS = 1 << 18
#: Pairs whose counts are sent to all tasks, at most.
FREQUENT = 1 << 20
#: A pair is written as one number: the first id times this, plus the second id.
BASE = 1 << 20
ADDED = ["n_first", "n_second", "n_groups", "groups", "n_links", "pairs", "times"]


def token_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    sizes = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        begun = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, begun + SLICE_TOKENS, "right")))
        yield batch.slice(at, end - at)
        at = end


def same_bytes(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """For each document whether it has bytes and both sides hold the same ones."""
    (data_a, at_a), (data_b, at_b) = a, b
    rows = zip(at_a, at_a[1:], at_b, at_b[1:])
    return pa.array([bool(e > s and e - s == f - t and np.array_equal(data_a[s:e], data_b[t:f])) for s, e, t, f in rows], pa.bool_())


def joined(values: pa.Array, ends: np.ndarray, mark: str) -> pa.Array:
    """Join texts in runs; ``ends`` has the place after each run's last text."""
    offsets = pa.array(np.append(0, ends), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, values), pa.scalar(mark, values.type))


def align_lists(first: pa.ListArray, second: pa.ListArray, lengths: list[pa.Array]) -> list[pa.Array]:
    """The columns ``ADDED`` of documents whose two lists of ids stand for the same bytes, at least one.

    ``lengths`` has the number of bytes of each id, per side.
    """
    ids = [pc.list_flatten(x) for x in (first, second)]
    document = pc.list_parent_indices(first)
    sizes = [pc.list_value_length(x).to_numpy() for x in (first, second)]
    tables = []
    for side, (tokens, length) in enumerate(zip(ids, lengths)):
        # sums run on over all documents, which both sides begin at the same byte: one number is document and end
        end = pc.cumulative_sum(pc.take(length, tokens))
        tables.append(pa.table({"end": end, f"token{side}": pa.array(np.arange(len(tokens)))}))
    links = tables[0].join(tables[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    closing = links.filter(pc.and_(pc.is_valid(links["token0"]), pc.is_valid(links["token1"])))
    group_ends = [closing[f"token{side}"].to_numpy() + 1 for side in (0, 1)]
    groups = pc.binary_join_element_wise(
        *(joined(pc.cast(t, pa.large_string()), e, ",") for t, e in zip(ids, group_ends)), pa.scalar("|", pa.large_string())
    )
    document_ends = np.searchsorted(group_ends[0], np.cumsum(sizes[0]), "right")
    token = [pc.fill_null_backward(links[f"token{side}"]) for side in (0, 1)]
    linked = pa.table({
        "document": pc.take(document, token[0]),
        "pair": pc.add(
            pc.multiply(pc.cast(pc.take(ids[0], token[0]), pa.int64()), BASE), pc.cast(pc.take(ids[1], token[1]), pa.int64())
        ),
    })
    n_links = np.bincount(linked["document"].to_numpy(), minlength=len(first))
    pairs = linked.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("document").combine_chunks()
    offsets = pa.array(np.searchsorted(pairs["document"].to_numpy(), np.arange(len(first) + 1)), pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pc.cast(pairs[c], t).combine_chunks()) for c, t in (("pair", pa.int64()), ("count_all", pa.int32()))]
    return [
        pa.array(sizes[0], pa.int64()), pa.array(sizes[1], pa.int64()), pa.array(np.diff(document_ends, prepend=0)),
        pc.cast(joined(groups, document_ends, ";"), pa.string()), pa.array(n_links, pa.int64()), *lists,
    ]


def aligned_columns(lists: list[pa.ListArray], tables: list[pa.LargeBinaryArray]) -> list[pa.Array]:
    """The columns ``ADDED`` of all documents; 0 or empty where the two sides do not stand for the same bytes."""
    alike = same_bytes(*(bytes_of(x, table) for x, table in zip(lists, tables)))
    lengths = [pc.cast(pc.binary_length(table), pa.int64()) for table in tables]
    found = align_lists(*(x.filter(alike) for x in lists), lengths)
    # documents that have been left out take a NULL, which becomes 0 or empty
    nothing = pa.scalar(None, pa.int64())
    place = pc.if_else(alike, pc.subtract(pc.cumulative_sum(pc.cast(alike, pa.int64())), 1), nothing)
    return [pc.coalesce(pc.take(c, place), pa.scalar(v, c.type)) for c, v in zip(found, [0, 0, 0, "", 0, [], []])]


def aligned_batches(
    batches: Iterator[pa.RecordBatch], first: str, second: str, tables: list[pa.LargeBinaryArray]
) -> Iterator[pa.RecordBatch]:
    """Replace two columns of token ids by the columns ``ADDED``, some tokens at a time."""
    for batch in (part for whole in batches for part in token_slices(whole, first)):
        columns = aligned_columns([batch.column(name) for name in (first, second)], tables)
        others = batch.drop_columns([first, second])
        yield pa.RecordBatch.from_arrays(others.columns + columns, others.schema.names + ADDED)


ADDED_TYPES = [LongType(), LongType(), LongType(), StringType(), LongType(), ArrayType(LongType()), ArrayType(IntegerType())]


def align(encoded: DataFrame, first: str, second: str, first_tokens: list[bytes], second_tokens: list[bytes]) -> DataFrame:
    """Align two columns of token ids; ``*_tokens`` has the bytes of each id.

    The two columns are replaced by ``n_first, n_second``, the numbers of tokens; ``n_groups`` and
    ``groups``, like ``1,2|7;3|8,9`` for the ids of either side; ``n_links``; and ``pairs`` and ``times``, each pair of linked ids
    (see ``BASE``) once with how often it is linked. Where the ids are NULL or none, or the two sides stand for
    different bytes, these are 0 or empty. Other columns stay, unless they have one of these names.
    """
    shared = encoded.sparkSession.sparkContext.broadcast([first_tokens, second_tokens])
    others = [f for f in encoded.schema.fields if f.name.lower() not in (*ADDED, first.lower(), second.lower())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aligned_batches(batches, first, second, [pa.array(tokens, pa.large_binary()) for tokens in shared.value])

    return encoded.select(*[f.name for f in others], first, second).mapInArrow(
        run, StructType([*others, *map(StructField, ADDED, ADDED_TYPES)])
    )


class ByteSide(dict):
    """Byte-pair ids, as the bytes of 32-bit numbers, by piece of text; texts repeat most of their pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        encoding = tiktoken.Encoding("ranks", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode, self.pieces = encoding.encode_ordinary, regex.compile(byte_pairs.SPLIT_PATTERN).findall

    def __missing__(self, piece: str) -> bytes:
        found = np.array(self.encode(piece), np.int32).tobytes()
        if len(piece) <= byte_pairs.LEAF_BYTES:
            if len(self) >= byte_pairs.REMEMBERED:
                self.clear()
            self[piece] = found
        return found


@lru_cache(maxsize=1)
def _sides(ranks: bytes, model: bytes) -> tuple[ByteSide, SentencePieceProcessor, list[pa.LargeBinaryArray]]:
    """Both encoders and the bytes of their tokens; a worker keeps them for its next tasks."""
    found, pieces = byte_pairs.read_ranks(ranks), SentencePieceProcessor(model_proto=model)
    tokens = sorted(found, key=found.get), sentence_pieces.token_bytes(pieces)
    return ByteSide(found), pieces, [pa.array(t, pa.large_binary()) for t in tokens]


def align_texts(docs: DataFrame, rank_file: str, model_file: str, text: str = "text") -> DataFrame:
    """Encode texts by byte pairs and by SentencePiece and align the two, as ``align`` does with ids that are stored.

    The byte pairs are those of the text after a space, which SentencePiece adds by itself. Special tokens in a
    text are plain text. NULL and empty texts, and those that SentencePiece changes, have no tokens here.
    """
    with open(rank_file, "rb") as ranks, open(model_file, "rb") as model:  # the size of a vocabulary is fixed
        shared = docs.sparkSession.sparkContext.broadcast([ranks.read(), model.read()])
    others = [f for f in docs.schema.fields if f.name.lower() not in (*ADDED, text.lower())]
    first, second = free_name(docs, "first"), free_name(docs, "second")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_side, piece_side, tables = _sides(*shared.value)

        def encoded() -> Iterator[pa.RecordBatch]:
            for batch in (part for whole in batches for part in slices(whole, text)):
                texts = [t or "" for t in batch.column(text).to_pylist()]
                ids = (b"".join(map(byte_side.__getitem__, byte_side.pieces(" " + t))) for t in texts)
                lists = [[np.frombuffer(x, np.int32) for x in ids], piece_side.encode(texts, num_threads=1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name) for f in others] + [pa.array(x, pa.list_(pa.int32())) for x in lists],
                    [f.name for f in others] + [first, second],
                )

        return aligned_batches(encoded(), first, second, tables)

    return docs.select(*[f.name for f in others], text).mapInArrow(
        run, StructType([*others, *map(StructField, ADDED, ADDED_TYPES)])
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, n, best``: how many documents hold each pair, and whether no other pair of its first id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table({"pair": pc.list_flatten(batch.column(0))})
            yield from table.group_by("pair", use_threads=False).aggregate([([], "count_all")]).to_batches()

    counts = aligned.select("pairs").mapInArrow(run, "pair long, count_all long").groupBy("pair").agg(F.sum("count_all").alias("n"))
    counts = cut_lineage(counts, "pair-counts")
    id_ = F.shiftright("pair", BASE.bit_length() - 1)
    highest = counts.groupBy(id_.alias("id")).agg(F.max("n").alias("highest"))
    return counts.join(highest, id_ == F.col("id")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """All pairs from some count on, ``most`` of them at most. Counts are grouped by the eighth of a doubling."""
    step = F.floor(F.log2("n") * 8).cast("int")
    least, room = None, most
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    return counts.where(F.lit(False) if least is None else step >= least)


def with_link_counts(aligned: DataFrame, most: int = FREQUENT) -> DataFrame:
    """Replace ``pairs`` and ``times`` of a stored table by ``n_best`` and ``count_sum``, sums over a document's links.

    ``count_sum`` adds up how many documents hold the linked pair. ``n_best`` counts the links whose pair is held by
    as many documents as any pair of its first id. Columns that have these names already are replaced.
    """
    counts = cut_lineage(pair_counts(aligned), "pairs")
    frequent = most_frequent(counts, most).toArrow().sort_by("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "best", "n")])
    added = ["n_best", "count_sum"]
    others = [f for f in aligned.schema.fields if f.name.lower() not in (*added, "pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *worths = shared.value
        for batch in batches:
            pair, time = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            row = pc.list_parent_indices(batch.column("pairs")).to_numpy()
            place = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            found = known[place] == pair if len(known) else np.zeros(len(pair), bool)
            sums = []
            for worth in worths:
                total = np.zeros(batch.num_rows, np.int64)
                np.add.at(total, row[found], worth[place[found]].astype(np.int64) * time[found])
                sums.append(pa.array(total))
            offsets = pa.array(np.searchsorted(row[~found], np.arange(batch.num_rows + 1)), pa.int32())
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (pair, time)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + sums + rest, [f.name for f in others] + [*added, "pairs", "times"]
            )

    types = [LongType(), LongType(), ArrayType(LongType()), ArrayType(IntegerType())]
    summed = aligned.mapInArrow(run, StructType([*others, *map(StructField, [*added, "pairs", "times"], types)]))
    row = free_name(summed, "row")
    summed = cut_lineage(summed.withColumn(row, F.monotonically_increasing_id()), "links")
    rest = summed.select(row, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    rest = rest.select(row, F.col("link.pairs").alias("pair"), F.col("link.times").alias("time")).join(counts, "pair")
    more = free_name(summed, "more")
    best, n = F.sum(F.col("best").cast("long") * F.col("time")), F.sum(F.col("n") * F.col("time"))
    both = summed.join(rest.groupBy(row).agg(F.struct(best.alias("n_best"), n.alias("count_sum")).alias(more)), row, "left")
    return both.select(*[f.name for f in others], *[
        (F.col(name) + F.coalesce(F.col(more)[name], F.lit(0))).alias(name) for name in added
    ])


def document_alignment(spark: SparkSession, base_dir: str, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Align the byte-pair and the SentencePiece tokens of every whole document.

    The two vocabularies default to those in the folder that ``TOKENIZER_DIR`` names. ``groups_sha256`` is the
    digest of ``groups``, or empty without tokens.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)
    aligned = align_texts(read_documents(spark, base_dir).select("doc_id", "text"), rank_file, model_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = aligned.select("doc_id", "n_first", "n_second", "n_groups", "n_links", digest, "pairs", "times")
    return with_link_counts(cut_lineage(stored, "aligned")).select(
        "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links", "n_best",
        "count_sum", "groups_sha256",
    )
