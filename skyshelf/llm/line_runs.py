"""Removal of runs of lines that occur earlier.

The lines of all documents form one long sequence of line names. Its suffixes are grouped by prefix
doubling, as for a suffix array: suffixes that share their first ``n`` lines are named after the first of
them, and the names of two neighbouring blocks give the name of the block twice as long. Each group is an
interval of the suffix array with a common prefix of ``n`` lines; suffixes alone in their group drop out.
What a document's later copies cover is removed, so maximal repeated runs go whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .documents import read_documents, text_key, text_or_empty

#: A repeated line is removed by itself if it has this many words; shorter ones only in a run of two or more.
LINE_WORDS = 8
PLACE = ["last", "doc_id", "_text", "line"]


def document_lines(docs: DataFrame) -> DataFrame:
    """A row per line that has a word, with its hash ``name`` and whether it is ``long``.

    ``line`` numbers these lines, ``at`` is the place among all lines of the text.
    """
    lines = F.transform(F.split(text_or_empty(), "\n"), lambda x, k: F.struct(k.alias("at"), x.alias("words")))
    lines = F.filter(lines, lambda x: x["words"].rlike(r"[^\x20\x09-\x0D]"))
    return docs.select("doc_id", text_key().alias("_text"), F.posexplode(lines).alias("line", "x")).select(
        F.col("doc_id").isNull().alias("last"), "doc_id", "_text", "line", "x.at", F.xxhash64("x.words").alias("name"),
        (F.regexp_count("x.words", F.lit(r"[^\x20\x09-\x0D]+")) >= LINE_WORDS).alias("long"),
    )


def grouped(blocks: DataFrame) -> DataFrame:
    """Keep blocks whose ``name`` comes at two places or more, and name them after the first place."""
    place = F.struct(*PLACE)
    groups = blocks.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("end"))
    groups = groups.where(F.col("first") != F.col("end")).select("name", "first")
    found = blocks.join(groups, "name")
    return found.withColumns({"later": F.col("first") != place, "name": F.xxhash64("first")}).drop("first")


def later_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, _text, gone, run`` of each document with lines that occur earlier: the places of the lines to
    remove, in order, and the length of the longest block that occurs earlier, a power of two."""
    blocks = cut_lineage(grouped(document_lines(docs)), "blocks")
    found = blocks.where("later and long").select("doc_id", "_text", F.array("at").alias("gone"), F.lit(1).alias("run"))
    size = 1
    while not blocks.isEmpty():
        after = blocks.select(
            F.col("doc_id").alias("id"), F.col("_text").alias("key"), (F.col("line") - size).alias("before"),
            F.col("name").alias("after"), F.col("at").alias("then"),
        )
        next_to = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("_text") == F.col("key")) & (F.col("line") == F.col("before"))
        twice = blocks.drop("then").join(after, next_to).select(*PLACE, "at", "then", F.xxhash64("name", "after").alias("name"))
        blocks, size = cut_lineage(grouped(twice), "blocks"), size * 2
        # longer blocks cover no more than the blocks of two lines in them
        gone = F.array("at", "then") if size == 2 else F.array().cast("array<int>")
        found = found.union(blocks.where("later").select("doc_id", "_text", gone.alias("gone"), F.lit(size).alias("run")))
    return found.groupBy("doc_id", "_text").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("gone")))).alias("gone"), F.max("run").alias("run")
    )


def without_later_runs(docs: DataFrame) -> DataFrame:
    """Remove lines that occur earlier, in the same document or one with a smaller ``doc_id``.

    A line of eight words or more goes by itself, a shorter one only with a neighbour in a run that occurs
    earlier. Blank lines stay and don't part a run. Adds ``n_lines``, ``n_removed`` and ``longest_run`` to all
    rows, replacing columns of these names. Rows alike in id and text count as one; those without an id come
    last. A NULL text stays NULL.
    """
    rows = docs.drop("n_lines", "n_removed", "longest_run").withColumn("_text", text_key())
    later = later_lines(docs).select(F.col("doc_id").alias("_id"), F.col("_text").alias("_key"), "gone", "run")
    rows = rows.join(later, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left")
    rows = rows.withColumn("_lines", F.split("text", "\n"))
    between = F.transform(
        F.concat(F.array(F.lit(-1)), "gone"),
        lambda x, k: F.slice("_lines", x + 2, F.coalesce(F.get("gone", k), F.size("_lines")) - x - 1),
    )
    return rows.withColumns(
        {
            "text": F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(between), "\n")),
            "n_lines": F.coalesce(F.size("_lines"), F.lit(0)), "n_removed": F.coalesce(F.size("gone"), F.lit(0)),
            "longest_run": F.coalesce("run", F.lit(0)),
        }
    ).drop("_text", "_id", "_key", "gone", "run", "_lines")


def document_lines_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that occur earlier, and how many these were."""
    return without_later_runs(read_documents(spark, base_dir).select("doc_id", "text"))
