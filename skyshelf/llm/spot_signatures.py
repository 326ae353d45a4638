"""Document fingerprints from spot signatures.

A spot signature is a common word together with the content words that follow it. Common words are
frequent in running text and rare in menus, addresses and code, so the signatures stand for what a
page says. A fingerprint is the set of a text's signatures, written as sorted hexadecimal numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import read_documents, text_key
from .words import slices

#: Common words of English, German, French and Spanish that begin a signature.
ANCHORS = frozenset(
    "the a an of and to in is was that for on with as by at are be this it "
    "der die das und in zu den von ist mit ein eine auf für des "
    "le la les de des et un une est que dans pour qui au "
    "el los las del y en una es con por para se".split()
)
#: Content words in a signature.
CHAIN = 2
#: A word whose hash is divisible by this is an anchor too, so that texts without common words have signatures.
RARE_ANCHOR = 16
SPACE = " \t\n\x0b\f\r"
MARKS = ".,;:!?\"'()[]{}<>*#"


def signatures(text: str, follow: int = CHAIN) -> set[int]:
    """Signatures of the text's anchors and of its beginning; a text without words has none."""
    words = [w.strip(MARKS) or w for w in text.lower().split()]
    if not words:
        return set()
    anchors, content = [(0, "")], []
    for word in words:
        common = word in ANCHORS
        if common or xxhash.xxh3_64_intdigest(word) % RARE_ANCHOR == 0:
            anchors.append((len(content) + (not common), word))
        if not common:
            content.append(word)
    hashed = xxhash.xxh3_64_intdigest
    return {hashed(" ".join([word, *content[at : at + follow]])) >> 24 for at, word in anchors}


def fingerprint(found: set[int]) -> str:
    return "".join(f"{x:010x}" for x in sorted(found))


def likeness(a: set[int], b: set[int], least: float = 0.0) -> float:
    """Jaccard similarity; 0 without counting if the sizes alone keep it below ``least``. Two empty sets are alike."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large:
        return 0.0
    common = len(a & b)
    return common / (small + large - common)


def with_next(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal documents into ranges of ``doc_id``, each followed by the first document of the next range.

    Rows come sorted by ``doc_id`` descending within their range, rows with ``_copy`` last. The range
    bounds are ids of the table, so a range's first document is the one whose id is its upper bound.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("id"))
    shares = [k / ranges for k in range(1, ranges)]
    found = ids.approxQuantile("id", shares, 0.1 / ranges) if shares else []
    highest = ids.agg(F.max("id")).first()[0]
    bounds = np.unique(np.array([*found, -np.inf if highest is None else highest]))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            id_ = batch.column("doc_id").cast(pa.float64(), safe=False).fill_null(-np.inf).to_numpy(zero_copy_only=False)
            at = np.searchsorted(bounds, id_)
            heads = np.flatnonzero(bounds[at] == id_)
            for rows, to, copy in ((batch, at, False), (batch.take(pa.array(heads)), (at[heads] + 1) % len(bounds), True)):
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(to.astype(np.int32)), pa.array(np.full(len(to), copy))],
                    [*rows.schema.names, "_range", "_copy"],
                )

    rows = docs.select("doc_id", "text", text_key().alias("_text"))
    dealt = rows.mapInArrow(deal, "doc_id long, text string, _text long, _range int, _copy boolean")
    return dealt.repartition("_range").sortWithinPartitions("_range", "_copy", F.col("doc_id").desc_nulls_last(), "_text")


def compare_with_next(dealt: DataFrame) -> DataFrame:
    """Fingerprint each document and its edited text, and compare it with that and with the next document."""
    columns = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def row(doc_id: int, text: str, spots: set[int], after: str, after_spots: set[int]) -> tuple:
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        edited_spots = signatures(edited)
        return (
            doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), fingerprint(spots),
            fingerprint(edited_spots), likeness(spots, edited_spots), likeness(spots, after_spots),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain.from_iterable(map(slices, batches)):
            out = []
            for doc_id, text, range_, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_range", "_copy"))):
                text = text or ""
                if copy and (held is None or held[3] != range_):
                    held = None
                    continue
                spots = signatures(text)
                if held is not None and held[3] == range_:
                    out.append(row(*held[:3], text, spots))
                held = None if copy else (doc_id, text, spots, range_)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], columns.replace(",", "").split()[::2])

    return dealt.mapInArrow(run, columns)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint all documents and measure how well the fingerprints tell an edit from another text.

    The edited text has its last third replaced by the beginning of the next document, in descending
    order of ``doc_id``; after the last comes the first. A NULL text counts as empty. Rows that share a
    ``doc_id`` follow each other in a fixed order; rows without one come last.
    """
    docs = read_documents(spark, base_dir)
    return compare_with_next(with_next(docs, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
