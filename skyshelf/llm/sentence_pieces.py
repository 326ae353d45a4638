"""SentencePiece BPE encoding from a table of each prefix's last token, and decoding.

A sequence of tokens is the encoding of its text exactly when each two neighbours are the encoding of their own
text. So the encoding of a prefix ends in the one token that matches there and is compatible with the last token
of what stands before it. An automaton finds the matches, one table entry per character holds that token, and
the ids are read off backwards. The time grows with the length of the text, also where no space cuts it.

Text without a piece of its own is written as its UTF-8 bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from .documents import read_documents
from .words import slices

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space in pieces.
SPACE = "▁"
#: Segments of text, and pairs of tokens, that a worker remembers before it starts over.
REMEMBERED = 400_000
REMEMBERED_PAIRS = 2_000_000
#: Longer segments are not remembered.
LONG_SEGMENT = 64
#: Spaces, marks and digits, then letters; and what a piece must not hold if texts are cut into these.
SEGMENT = rf"{SPACE}*[^{SPACE}\p{{L}}]*\p{{L}}*"
ACROSS = rf"[^{SPACE}]{SPACE}|\p{{L}}\P{{L}}"
#: In the table of last tokens: a character that no piece holds, and the beginning.
UNKNOWN = -1


def token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes that each id stands for; ids for the beginning, the end and the unknown have none."""
    out = []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            out.append(bytes([int(piece[1:-1], 16)]))
        else:
            out.append(b"" if model.is_control(k) or model.is_unknown(k) else piece.replace(SPACE, " ").encode())
    return out


class Compatible(dict):
    """Whether token ``b`` can follow ``a``, by ``(a, b)``; a missing pair is tested on demand."""

    def __init__(self, model: SentencePieceProcessor, pieces: dict[int, str]):
        super().__init__()
        self.pieces = pieces | {UNKNOWN: ""}
        self.order = {piece: -model.get_score(k) for k, piece in pieces.items()}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """The text of the two must be encoded as these two tokens."""
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        pieces = [self.pieces[k] for k in pair if k != UNKNOWN]
        self[pair] = self.merge("".join(pieces)) == pieces
        return self[pair]

    def merge(self, text: str) -> list[str]:
        """Join the neighbours of best score, the leftmost first, until none can be joined."""
        parts, order = list(text), self.order
        while True:
            joined = [a + b for a, b in zip(parts, parts[1:])]
            scored = [(order[p], k) for k, p in enumerate(joined) if p in order]
            if not scored:
                return parts
            _, k = min(scored)
            parts[k : k + 2] = [joined[k]]


class SegmentEncoder(dict):
    """Token ids, as the bytes of 32-bit numbers, by segment of normalised text; missing ones are encoded on demand."""

    def __init__(self, model: SentencePieceProcessor):
        super().__init__()
        ids = range(model.get_piece_size())
        pieces = {k: model.id_to_piece(k) for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))}
        if any(map(model.is_unused, ids)):
            raise ValueError("models with unused pieces are not supported")
        if not set().union(*pieces.values()) <= set(pieces.values()):
            raise ValueError("every character of a piece must be a piece itself")
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.compatible = Compatible(model, pieces)
        self.automaton = ahocorasick.Automaton()
        for k, piece in pieces.items():
            self.automaton.add_word(piece, (len(piece), k))
        self.automaton.make_automaton()
        # texts can be cut where no piece reaches across, so that most segments have been seen before
        whole = any(map(regex.compile(ACROSS).search, pieces.values()))
        self.segments = regex.compile(r"(?s).+" if whole else SEGMENT).findall

    def __missing__(self, segment: str) -> bytes:
        found = np.array(self.encode(segment), np.int32).tobytes()
        if len(segment) <= LONG_SEGMENT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[segment] = found
        return found

    def encode(self, segment: str) -> list[int]:
        # the last token of each prefix and its length; entry 0 is that of the empty prefix
        last, sizes, compatible = [UNKNOWN] * (len(segment) + 1), [1] * (len(segment) + 1), self.compatible
        for at, (size, token) in self.automaton.iter(segment):
            if last[at + 1] == UNKNOWN and compatible[last[at + 1 - size], token]:
                last[at + 1], sizes[at + 1] = token, size
        out, at = [], len(segment)
        while at:
            if last[at] == UNKNOWN:
                out.extend(self.byte_ids[b] for b in reversed(segment[at - 1].encode()))
            else:
                out.append(last[at])
            at -= sizes[at]
        return out[::-1]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> tuple[SentencePieceProcessor, SegmentEncoder]:
    """A worker keeps what it has encoded for its next tasks."""
    processor = SentencePieceProcessor(model_proto=model)
    return processor, SegmentEncoder(processor)


def bytes_of(lists: pa.ListArray, table: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all lists of token ids on end, and where each list's begin (one entry more than lists)."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    tokens = pc.take(table, lists.flatten())
    if len(tokens) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(lists) + 1, np.int64)
    _, offsets, data = tokens.buffers()
    begin = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(sizes)) + tokens.offset]
    return np.frombuffer(data or b"", np.uint8), begin


def _others(rows: DataFrame, *replaced: str) -> list[StructField]:
    names = {name.lower() for name in replaced}
    return [f for f in rows.schema.fields if f.name.lower() not in names]


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column by its token ids, an array of int. NULL and empty texts have no tokens.

    All other columns stay; one that is already named like ``ids`` is replaced. Repeated rows stay rows of their own.
    """
    with open(model_file, "rb") as file:  # the size of a vocabulary is fixed
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    others = _others(docs, text, ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, encoder = _encoder(shared.value)
        for batch in chain.from_iterable(slices(whole, text) for whole in batches):
            values, ends = [np.zeros(0, np.int32)], [0]
            for value in batch.column(text).to_pylist():
                segments = encoder.segments(model.normalize(value)) if value else []
                values.append(np.frombuffer(b"".join(map(encoder.__getitem__, segments)), np.int32))
                ends.append(ends[-1] + len(values[-1]))
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in others] + [column], [f.name for f in others] + [ids]
            )

    return docs.select(*[f.name for f in others], text).mapInArrow(
        run, StructType([*others, StructField(ids, ArrayType(IntegerType()))])
    )


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the text that the token ids stand for. NULL ids give an empty text.

    The space that encoding puts before a text is taken off again. Bytes that are no UTF-8 become U+FFFD.
    """
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())
    others = _others(encoded, decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(token_bytes(SentencePieceProcessor(model_proto=shared.value)), pa.large_binary())
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                data, begin = bytes_of(batch.column(ids), table)
                whole_texts = (data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(begin, begin[1:]))
                texts = [t.removeprefix(" ") for t in whole_texts]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(f.name) for f in others] + [pa.array(texts, pa.string())],
                    [f.name for f in others] + [decoded],
                )

    return encoded.select(*[f.name for f in others]).mapInArrow(run, StructType([*others, StructField(decoded, StringType())]))


def document_pieces(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode every whole document and decode it again; one row of counts and digests per document.

    ``model_file`` defaults to the 32k vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    tokens = decode(encode(read_documents(spark, base_dir).select("doc_id", "text"), path), path)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
