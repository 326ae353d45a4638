"""Byte-level BPE encoding by a tree of halves, and decoding.

A piece of text is encoded in halves, recursively. Two encoded neighbours are joined by encoding a
window around their border anew, growing it until the tokens at its edges go with the tokens outside.
Merging by rank gives a sequence exactly when it gives each two neighbours of it when they are encoded
alone, so the joined sequence is then the encoding of the whole piece. Decoding joins the tokens'
bytes, which needs no repair at borders.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from .documents import read_documents
from .words import slices

#: Cuts a text into pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces of up to this many bytes are encoded without halving.
LEAF_BYTES = 64
#: Encoded pieces that a worker remembers before it starts over.
REMEMBERED = 200_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class PieceEncoder(dict):
    """Token ids by piece of text; a missing piece is encoded on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fitting: dict[tuple[int, int], bool] = {}

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
            self.fitting.clear()
        ids = self.encode(piece.encode())
        if len(piece) <= LEAF_BYTES:
            self[piece] = ids
        return ids

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) <= LEAF_BYTES:
            return self.merge(piece)
        half = len(piece) // 2
        return self.join(self.encode(piece[:half]), self.encode(piece[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbours' bytes from their encodings."""
        back, ahead = 1, 1
        while True:
            back, ahead = min(back, len(left)), min(ahead, len(right))
            before, after = left[: len(left) - back], right[ahead:]
            middle = self.merge(b"".join(self.tokens[t] for t in left[len(left) - back :] + right[:ahead]))
            fits_before = not before or self.fit(before[-1], middle[0])
            fits_after = not after or self.fit(middle[-1], after[0])
            if fits_before and fits_after:
                return before + middle + after
            back, ahead = back * (1 if fits_before else 2), ahead * (1 if fits_after else 2)

    def fit(self, a: int, b: int) -> bool:
        """Whether the bytes of two tokens, encoded alone, give these two tokens."""
        if (a, b) not in self.fitting:
            self.fitting[a, b] = self.merge(self.tokens[a] + self.tokens[b]) == [a, b]
        return self.fitting[a, b]

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the leftmost first, until none can be joined."""
        n, ranks = len(piece), self.ranks
        ends, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[piece[k : k + 2]], k, k + 2) for k in range(n - 1) if piece[k : k + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, k, end = heapq.heappop(heap)
            middle = ends[k]
            if middle <= k or middle >= n or ends[middle] != end:
                continue  # one of the two has been joined with another neighbour
            ends[k], ends[middle] = end, 0
            if end < n:
                previous[end] = k
                if (token := piece[k : ends[end]]) in ranks:
                    heapq.heappush(heap, (ranks[token], k, ends[end]))
            if (p := previous[k]) >= 0 and (token := piece[p:end]) in ranks:
                heapq.heappush(heap, (ranks[token], p, end))
        out, k = [], 0
        while k < n:
            out.append(ranks[piece[k : ends[k]]])
            k = ends[k]
        return out


def _ship(spark: SparkSession, rank_file: str) -> Broadcast:
    """Send the vocabulary, whose size is fixed, to all executors."""
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its token ids, an array of int. A NULL text has no tokens.

    A column that is already named like ``ids`` is replaced.
    """
    ranks = _ship(docs.sparkSession, rank_file)
    others = [f for f in docs.schema.fields if f.name not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = PieceEncoder(read_ranks(ranks.value)), regex.compile(SPLIT_PATTERN).findall
        for whole in batches:
            for batch in slices(whole, text):
                values, ends = [np.zeros(0, np.int32)], [0]
                for value in batch.column(text).to_pylist():
                    found = np.fromiter(chain.from_iterable(map(encoder.__getitem__, split(value or ""))), np.int32)
                    values.append(found)
                    ends.append(ends[-1] + len(found))
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name) for f in others] + [column], [f.name for f in others] + [ids]
                )

    return docs.select(*[f.name for f in others], text).mapInArrow(
        run, StructType([*others, StructField(ids, ArrayType(IntegerType()))])
    )


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for. NULL ids give no bytes."""
    ranks = _ship(encoded.sparkSession, rank_file)
    others = [f for f in encoded.schema.fields if f.name != decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = [token for token, _ in sorted(read_ranks(ranks.value).items(), key=lambda x: x[1])]
        lengths = np.array([len(t) for t in tokens])
        begin, table = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                out = []
                for row in batch.column(ids):
                    found = np.asarray(row.values) if row.is_valid else np.zeros(0, np.int32)
                    size = lengths[found]
                    place = np.arange(size.sum()) + np.repeat(begin[found] - np.cumsum(size) + size, size)
                    out.append(table[place].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name) for f in others] + [pa.array(out, pa.binary())],
                    [f.name for f in others] + [decoded],
                )

    return encoded.select(*[f.name for f in others]).mapInArrow(run, StructType([*others, StructField(decoded, BinaryType())]))


def with_digests(tokens: DataFrame) -> DataFrame:
    """Token count and SHA-256 of the ids and of the decoded bytes."""
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode every whole document and decode it again; one row of counts and digests per document.

    ``rank_file`` defaults to the 50k vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = read_documents(spark, base_dir).select("doc_id", "text")
    return with_digests(decode(encode(docs, path), path))
