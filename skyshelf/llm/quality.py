"""Quality verdicts from rules that vote.

Each rule calls a document good or bad or abstains. How far a rule can be trusted is not given: an
expectation-maximisation over all documents' votes estimates how often each rule is right about good and
about bad documents. A document is kept when it is more likely good than bad under these rates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .documents import read_documents, text_or_empty

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Passes of the estimation; it ends earlier when no rate moves by more than the tolerance.
PASSES, TOLERANCE = 30, 1e-3


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``_m`` of counts that the rules look at. A NULL text counts as empty."""
    words = F.filter(F.split(text_or_empty(text), SPACE), lambda w: w != "")
    lines = F.filter(F.split(text_or_empty(text), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.withColumns({"_words": words, "_lines": lines})
    rows = rows.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    n = F.size("_words")
    windows = F.when(
        n >= REPEAT_WORDS,
        F.transform(
            F.sequence(F.lit(1), n - (REPEAT_WORDS - 1)), lambda k: F.xxhash64(F.slice("_hashes", k, REPEAT_WORDS))
        ),
    )
    rows = rows.withColumn("_windows", windows)
    # windows in the order of their hashes, only where a hash comes twice
    by_hash = F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("k")))),
    )
    rows = rows.withColumn("_by_hash", by_hash)
    again = F.filter(
        "_by_hash",
        lambda x, k: F.get("_by_hash", k - 1)["h"].eqNullSafe(x["h"]) | F.get("_by_hash", k + 1)["h"].eqNullSafe(x["h"]),
    )
    rows = rows.withColumn("_starts", F.sort_array(F.transform(again, lambda x: x["k"])))
    # a start covers the words up to the next start, eight at most
    covered = F.aggregate(
        F.transform("_starts", lambda s, k: F.coalesce(F.least(F.get("_starts", k + 1) - s, F.lit(REPEAT_WORDS)), F.lit(REPEAT_WORDS))),
        F.lit(0), lambda a, b: a + b,
    )
    joined = F.concat_ws("", "_words")
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.length(joined).cast("long").alias("word_chars"),
        (F.length(joined) - F.length(F.regexp_replace(joined, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.array_distinct("_hashes")).cast("long").alias("n_distinct"),
        F.length(F.regexp_replace(joined, r"[^\p{L}]+", "")).cast("long").alias("n_letters"),
    )
    return rows.withColumn("_m", measures).drop("_words", "_lines", "_hashes", "_windows", "_by_hash", "_starts")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes(m: Column) -> list[Column]:
    """1 for good, -1 for bad and 0 for no opinion, one column per rule."""
    n, chars = m["n_words"], m["word_chars"]
    return [
        _vote(n >= 50, n < LEAST_WORDS),
        _vote(20 * m["n_repeat_words"] <= n, 100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * n),
        _vote(100 * m["n_symbols"] <= chars, 20 * m["n_symbols"] > chars),
        _vote((chars >= 3 * n) & (chars <= 9 * n), (chars < 2 * n) | (chars > 15 * n)),
        _vote(10 * m["n_dup_lines"] <= m["n_lines"], (m["n_dup_lines"] > 2) & (10 * m["n_dup_lines"] > 3 * m["n_lines"])),
        # long texts repeat more of their words, so the bar for them falls with the root of their length
        _vote(m["n_distinct"] >= 3 * F.sqrt(n), m["n_distinct"] < F.sqrt(n)),
        _vote(100 * m["n_letters"] >= 90 * chars, 100 * m["n_letters"] < 50 * chars),
    ]


#: How often a rule calls good and bad documents bad, has no opinion and calls them good, before learning.
#: A bad document usually breaks one rule or two and passes the others.
FIRST_GUESS = ((0.002, 0.098, 0.9), (0.3, 0.1, 0.6))
FIRST_SHARE = 0.8
#: The first guess counts as much as this many documents, which matters for small tables only.
GUESS_WEIGHT = 20


def posterior(vote: list[Column], share: float, rates: list[tuple]) -> Column:
    """Probability that a document is good, given its votes, the share of good ones and each rule's rates."""
    odds = F.lit(math.log(share / (1 - share)))
    for v, (good, bad) in zip(vote, rates):
        weigh = [math.log(g / b) for g, b in zip(good, bad)]
        odds = odds + F.when(v < 0, weigh[0]).when(v > 0, weigh[2]).otherwise(weigh[1])
    return 1 / (1 + F.exp(-odds))


def estimate(patterns: DataFrame, rules: int) -> tuple[float, list[tuple]]:
    """Share of good documents, and how often each rule votes each way on good and on bad documents.

    ``patterns`` has the votes ``v0, v1, ...`` and their count ``n``, at most ``3 ** rules`` rows. Only
    one row of sums comes to the driver in each pass.
    """
    share, rates = FIRST_SHARE, [FIRST_GUESS] * rules
    vote = [F.col(f"v{k}") for k in range(rules)]
    for _ in range(PASSES):
        rows = patterns.withColumn("good", posterior(vote, share, rates))
        weights = {"good": F.col("n") * F.col("good"), "bad": F.col("n") * (1 - F.col("good"))}
        sums = [F.sum(F.when(v == x, w)) for v in vote for w in weights.values() for x in (-1, 0, 1)]
        good, bad, *by_vote = (x or 0.0 for x in rows.agg(*map(F.sum, weights.values()), *sums).first())
        if not good + bad:
            break
        was, share = share, (good + 1) / (good + bad + 2)
        part = lambda k, total, guess: tuple(
            (x + GUESS_WEIGHT * g) / (total + GUESS_WEIGHT) for x, g in zip(by_vote[k : k + 3], guess)
        )
        moved = rates
        rates = [(part(6 * k, good, FIRST_GUESS[0]), part(6 * k + 3, bad, FIRST_GUESS[1])) for k in range(rules)]
        change = [abs(a - b) for old, new in zip(moved, rates) for x, y in zip(old, new) for a, b in zip(x, y)]
        if max(abs(was - share), *change) < TOLERANCE:
            break
    return share, rates


def judge(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, good, kept`` to all rows.

    ``good`` is the posterior probability of a good document. Documents with fewer than 20 words, or with
    over 30 % of their words in repeated runs of eight, have ``base_failed`` and are not kept. Columns of
    these names that ``docs`` has already are replaced.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "good", "kept"]
    measured = cut_lineage(with_measures(docs.drop(*added), text).drop(*([] if keep_text else [text])), "measures")
    vote = votes(F.col("_m"))
    named = [v.alias(f"v{k}") for k, v in enumerate(vote)]
    patterns = measured.select(*named).groupBy(*[f"v{k}" for k in range(len(vote))]).agg(F.count("*").alias("n"))
    share, rates = estimate(cut_lineage(patterns.coalesce(1), "patterns"), len(vote))
    m = F.col("_m")
    failed = (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])
    rows = measured.withColumns({k: m[k] for k in added[:5]} | {"base_failed": failed})
    rows = rows.withColumn("good", posterior(vote, share, rates)).drop("_m")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= 0.5))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document; a row of counts and the verdict for each."""
    return judge(read_documents(spark, base_dir).select("doc_id", "text"), keep_text=False)
