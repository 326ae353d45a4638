"""Secrets in texts: known forms, and strings that are too random to be words.

Three patterns find assigned values, access keys and hexadecimal keys. Any other long unbroken string is
put to a battery of tests against what names and words of its length look like: how evenly it uses its
alphabet, how often the kind of character changes, and how neighbours depend on each other. The level at
which strings count as secrets follows from all strings of all texts, so that about one in a thousand
finds is false.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .documents import read_documents, text_or_empty

ASSIGNED = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_VALUE = 12
#: Strings that the tests look at.
UNBROKEN = r"[A-Za-z0-9+/_=\uE000-]{20,}"
#: Stands for the characters of a known form; a text's own such characters are taken out before.
MASK = "\uE000"
#: Matches whose places are summed up at once.
RUN = 128
FALSE_FINDS = 0.001
KINDS = ["assign", "access", "hex", "random"]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once although it is used several times or inside a loop."""
    return F.get(F.transform(F.array(value), use), 0)


def cut_at(text: Column, pattern: str) -> Column:
    """The matches of a pattern, leftmost first, none overlapping, each after the text before it: ``0`` and ``1``."""
    between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.filter(F.arrays_zip(between.alias("0"), hits.alias("1")), lambda p: p["1"].isNotNull())


def with_places(pairs: Column) -> Column:
    """Structs of ``start``, ``end`` and ``hit`` for the matches that ``cut_at`` gives.

    Places are running sums of lengths. Adding to an array copies it, so they are taken in runs of ``RUN`` matches,
    each from where the runs before it end.
    """
    empty = F.expr("cast(array() as array<struct<start:int,end:int,hit:string>>)")
    length = lambda pair: F.length(pair["0"]) + F.length(pair["1"])

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["0"])
        end = start + F.length(pair["1"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["1"].alias("hit"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def next_run(state: Column, size: Column) -> Column:
        return F.struct((state["at"] + size).alias("at"), F.concat(state["begins"], F.array(state["at"])).alias("begins"))

    def place(runs: Column) -> Column:
        sizes = F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda total, pair: total + length(pair)))
        start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("begins"))
        begins = F.aggregate(sizes, start, next_run, lambda state: state["begins"])
        return F.flatten(F.transform(F.arrays_zip(runs.alias("run"), begins.alias("begin")), lambda r: F.aggregate(
            r["run"], F.struct(r["begin"].alias("at"), empty.alias("spans")), add, lambda state: state["spans"])))

    last = lambda all_pairs: F.floor((F.greatest(F.size(all_pairs), F.lit(1)) - 1) / RUN).cast("int")
    runs = lambda all_pairs: F.transform(F.sequence(F.lit(0), last(all_pairs)), lambda k: F.slice(all_pairs, k * RUN + 1, RUN))
    return bound(pairs, lambda all_pairs: bound(runs(all_pairs), place))


def matches(text: Column, pattern: str) -> Column:
    """The matches of a pattern as structs of ``start``, ``end`` and ``hit``, leftmost first, none overlapping."""
    empty = F.expr("cast(array() as array<struct<start:int,end:int,hit:string>>)")
    return F.when(text.rlike(pattern), with_places(cut_at(text, pattern))).otherwise(empty)


def long_enough(hit: Column) -> Column:
    """Whether an assigned value has the length of a secret."""
    return F.length(F.regexp_extract(hit, ASSIGNED, 2)) >= LEAST_VALUE


def masked(text: Column, pattern: str, rule: Callable[[Column], Column] | None = None) -> Column:
    """The text with each match that meets the rule written as so many ``MASK``."""
    hide = lambda hit: F.repeat(F.lit(MASK), F.length(hit))
    cover = lambda hit: hide(hit) if rule is None else F.when(rule(hit), hide(hit)).otherwise(hit)
    between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.transform(F.arrays_zip(between.alias("0"), hits.alias("1")), lambda p: F.concat(p["0"], F.when(p["1"].isNull(), "").otherwise(cover(p["1"]))))
    return F.when(text.rlike(pattern), F.array_join(pairs, "")).otherwise(text)


def surprise(s: Column) -> Column:
    """How far a string is from words and names of its length, as a normal score; higher is more random."""
    n = F.length(s).cast("double")
    # alphabet of the likely encoding: digits, hexadecimal, base32, lower case with digits, base64
    size = (
        F.when(s.rlike(r"^[0-9]+$"), 10.0).when(s.rlike(r"^([0-9a-f]+|[0-9A-F]+)$"), 16.0)
        .when(s.rlike(r"^[A-Z2-7]+=*$"), 32.0).when(s.rlike(r"^[a-z0-9_-]+$"), 36.0).otherwise(64.0)
    )
    # letters of words have an index of coincidence near 0.066, whatever alphabet they are written in
    uneven = F.greatest(size * 0.066 - 1, F.lit(0.2))
    symbols = F.split(s, "")
    squares = F.aggregate(
        F.array_distinct(symbols), F.lit(0.0),
        lambda total, c: total + F.pow((F.length(s) - F.length(F.replace(s, c, F.lit("")))).cast("double"), F.lit(2.0)),
    )
    chi = squares * size / n - n
    even = (size - 1 + n * uneven - chi) / F.sqrt(2 * (size - 1) + 4 * n * uneven)
    # runs of one kind of character: words and names change kind at about one place in seven
    kinds = F.translate(s, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "A" * 26 + "a" * 26 + "0" * 10)
    runs = F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")).cast("double")
    changes = (runs - 1 - (n - 1) * 0.15) / F.sqrt((n - 1) * 0.15 * 0.85)
    # serial correlation: in words vowels and consonants alternate, so few neighbours are of one sort
    sorts = F.translate(F.lower(s), "aeiouybcdfghjklmnpqrstvwxz0123456789", "v" * 6 + "c" * 20 + "d" * 10)
    same = (n - F.length(F.regexp_replace(sorts, r"v(?=c)|c(?=v)", ""))) / (n - 1)
    apart = (0.6 - same) * F.sqrt((n - 1) / 0.24)
    return (even + changes + apart) / F.sqrt(F.lit(3.0))


def chance(score: Column) -> Column:
    """Probability of a normal score at least as high, by a curve that is within a few hundredths of it."""
    high = 0.5 * F.exp(-0.717 * F.abs(score) - 0.416 * score * score)
    return F.when(score >= 0, high).otherwise(1 - high)


def level(scores: DataFrame) -> float:
    """The lowest score at which at most the share ``FALSE_FINDS`` of finds is expected to be false.

    Scores are counted in steps of a hundredth between -10 and 40, so the counts have a fixed size.
    """
    steps = scores.select(F.greatest(F.least(F.floor(F.col("score") * 100), F.lit(4000)), F.lit(-1000)).alias("step"))
    counts = steps.groupBy("step").count().coalesce(1)
    above = F.sum("count").over(Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    ranked = counts.select("step", above.alias("above"), total.alias("total"))
    passed = ranked.where(chance(F.col("step") / 100) * F.col("total") <= FALSE_FINDS * F.col("above"))
    lowest = passed.agg(F.min("step")).first()[0]
    return float("inf") if lowest is None else lowest / 100


def of_kind(found: Column, kind: int) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(kind).alias("kind")))


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by ``spans``, structs of ``start, end, kind`` in the order of the text.

    Places are in code points, the end exclusive. ``kind`` is a place in ``KINDS``. A random string is left
    out where it overlaps a known form. A NULL text has no spans.
    """
    t = F.col("_text")
    rows = docs.withColumn("_text", text_or_empty(text)).drop(text)
    known = [matches(t, p) for p in (ASSIGNED, ACCESS, HEX)]
    known[0] = F.filter(known[0], lambda x: long_enough(x["hit"]))
    spans = [of_kind(found, k) for k, found in enumerate(known)]
    rows = rows.withColumn("_known", F.sort_array(F.concat(*spans), asc=True))
    # known forms are masked by a character that counts as part of a long string: such a string is left out whole
    rows = rows.withColumn("_text", masked(F.translate(t, MASK, "\0"), ASSIGNED, long_enough))
    rows = rows.withColumn("_text", masked(t, ACCESS)).withColumn("_text", masked(t, HEX))
    free = F.filter(matches(t, UNBROKEN), lambda x: ~F.contains(x["hit"], F.lit(MASK)))
    scored = F.transform(free, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), surprise(x["hit"]).alias("score")))
    found = cut_lineage(rows.withColumn("_scored", scored).drop("_text"), "spans")
    least = level(found.select(F.explode("_scored.score").alias("score")))
    random = of_kind(F.filter("_scored", lambda x: x["score"] >= F.lit(least)), KINDS.index("random"))
    order = lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))
    return found.withColumn("spans", F.sort_array(F.transform(F.concat("_known", random), order))).drop("_known", "_scored")


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda x: F.element_at(F.array(*map(F.lit, KINDS)), x["kind"] + 1)
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", name(x), x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the secrets of every document: counts and a digest of the known forms, and all spans."""
    found = with_spans(read_documents(spark, base_dir).select("doc_id", "text"))
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
