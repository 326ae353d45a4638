"""Sampling documents so that sources, languages and topics get the shares of tokens they should.

Tokens are summed by cell, a combination of source, language and topic. Iterative proportional fitting
scales the cells to one target after the other until all hold. No cell can give more than it has. A
document's probability of being sampled is what its cell gives divided by what it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .documents import read_documents, text_or_empty

#: Share of all tokens to sample.
KEEP = 0.5
#: Targets are the shares that values have, raised to this power and scaled to 1: below 1, small ones gain.
FLATTEN = 0.7
#: Rounds over all targets, and how many of them run between two looks at the error.
ROUNDS, TOGETHER, TOLERANCE = 24, 4, 0.002
MARGINS = ["_source", "_lang", "_topic"]


def topic(text: Column) -> Column:
    """What kind of text it is, by its form: the table of documents names no topic."""
    size = F.length(text)
    lines = size - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    return (
        F.when(F.regexp_count(text, F.lit(r"[#*$%&|<>{}=]")) * 50 > size, "markup")
        .when(F.regexp_count(text, F.lit(r"[0-9]")) * 20 > size, "figures")
        .when(size < 80 * lines, "list").when(size < 1500, "note").otherwise("prose")
    )


def with_cells(docs: DataFrame) -> DataFrame:
    """Add the cell's columns and ``_tokens``, the number of words; NULL is a value like others."""
    text = text_or_empty()
    return docs.withColumns(
        {
            "_source": F.coalesce("source", F.lit("")), "_lang": F.coalesce("lang", F.lit("")), "_topic": topic(text),
            "_tokens": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"),
        }
    )


def natural_targets(cells: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """``value`` and its target ``share``, from the shares of tokens that the values have."""
    sums = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("w"))
    total = sums.agg(F.sum("w").alias("total"))
    return sums.join(F.broadcast(total)).select("value", (F.col("w") / F.col("total")).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = KEEP) -> DataFrame:
    """Add ``rate``, the share of each cell's ``tokens`` to sample.

    ``targets`` gives the wanted share of each value of a column. A value without a target gets no tokens.
    Targets that cannot hold with the tokens there are, are met as nearly as the cells allow.
    """
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    rows = cells
    for margin, wanted in targets.items():
        wanted = wanted.select(F.col("value").alias(margin), (F.col("share") * budget).alias(f"want{margin}"))
        rows = rows.join(wanted, margin, "left").fillna(0.0, [f"want{margin}"])
    rows = cut_lineage(rows.withColumn("weight", F.col("tokens") * F.lit(float(keep))).coalesce(1), "cells")
    for _ in range(ROUNDS // TOGETHER):
        for margin in list(targets) * TOGETHER:
            rows = rows.withColumn("sum", F.sum("weight").over(Window.partitionBy(margin)))
            scaled = F.when(F.col("sum") > 0, F.col("weight") * F.col(f"want{margin}") / F.col("sum")).otherwise(0.0)
            rows = rows.withColumn("weight", F.least(scaled, F.col("tokens").cast("double"))).drop("sum")
        rows = cut_lineage(rows.coalesce(1), "cells")
        errors = [
            rows.groupBy(m).agg(F.abs(F.sum("weight") - F.first(f"want{m}")).alias("off")).select("off") for m in targets
        ]
        if (reduce(DataFrame.union, errors).agg(F.max("off")).first()[0] or 0) <= TOLERANCE * budget:
            break
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(F.lit(float(keep)))
    return rows.withColumn("rate", rate).drop("weight", *[f"want{m}" for m in targets])


def sample(docs: DataFrame, keep: float = KEEP, seed: int = 11) -> DataFrame:
    """Add ``tokens``, ``probability`` and ``sampled`` to every row; columns of these names are replaced.

    The draw depends on id and text, so it can be repeated, and rows alike in both fall alike. Texts without
    words are sampled at the rate ``keep`` where their whole cell has none.
    """
    rows = with_cells(docs.drop("tokens", "probability", "sampled"))
    cells = cut_lineage(rows.groupBy(*MARGINS).agg(F.sum("_tokens").alias("tokens")).coalesce(1), "cells")
    rates = rake(cells, {m: natural_targets(cells, m) for m in MARGINS}, keep).drop("tokens")
    # written, so that its true size decides whether it is small enough to be sent to all executors
    rates = cut_lineage(rates.coalesce(1), "rates")
    draw = (F.xxhash64("doc_id", "text", F.lit(seed)).bitwiseAND((1 << 53) - 1)) / F.lit(float(1 << 53))
    return (
        rows.join(rates, MARGINS).withColumn("sampled", draw < F.col("rate"))
        .withColumnsRenamed({"_tokens": "tokens", "rate": "probability"}).drop(*MARGINS)
    )


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its probability in the mixture and whether it was drawn."""
    return sample(read_documents(spark, base_dir)).drop("text")
