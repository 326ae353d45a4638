"""A text corpus from raw documents: judged, cleaned, deduplicated, mixed and encoded, stage by stage."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyshelf.llm import byte_pairs, line_runs, mixing, near_duplicates, quality
from skyshelf.llm.documents import read_documents, text_key
from skyshelf.session import cut_lineage

#: Documents that share this many hundredths of their word runs, or more, are near-duplicates of each other.
ALIKE_PERCENT = 80


#: The columns that stages read. Any others pass through a stage as one, so that no name of theirs can clash.
READ = ["doc_id", "text", "lang", "source", "n_chars"]
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """Let a stage keep all other columns of the documents unchanged. Only one named like a column that it adds is replaced."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in READ]
        if not others:
            return stage(spark, docs, base_dir)
        left = stage(spark, docs.select(*READ, F.struct(*others).alias("other_columns")), base_dir)
        added = [c for c in left.columns if c not in (*READ, "other_columns")]
        own = [c for c in docs.columns if c not in added and (c in others or c in left.columns)]
        return left.select(*[F.col("other_columns")[c].alias(c) if c in others else F.col(c) for c in own], *added)

    return run


@keeping_columns
def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs).where("kept").select(docs.columns)


@keeping_columns
def new_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; one of which nothing is left goes."""
    left = line_runs.without_later_runs(docs)
    left = left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@keeping_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id; of repeated rows, one."""
    kept = near_duplicates.near_duplicate_groups(docs, percent=ALIKE_PERCENT).where("kept").groupBy("doc_id", F.col("_text").alias("_key")).count()
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (text_key() == kept["_key"])
    once, repeated = (docs.join(kept.where(rows), same, "left_semi") for rows in ("count = 1", "count > 1"))
    return once.union(repeated.dropDuplicates(["doc_id", "text"]))


@keeping_columns
def mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics have their target shares."""
    return mixing.sample(docs).where("sampled").select(docs.columns)


@keeping_columns
def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as token ids, with digests by which a reader can check them."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)
    encoded = byte_pairs.decode(byte_pairs.encode(docs, rank_file), rank_file)
    digests = {"n_tokens": F.size("ids").cast("long"), "decoded_sha256": F.sha2("decoded", 256)}
    return encoded.withColumns(digests).drop("decoded")


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_each_group),
    ("mixture", mixture),
    ("byte pairs", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows are written and read again by the next."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
