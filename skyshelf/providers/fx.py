"""EUR to USD conversion rates for the providers that price in euros.

The rate of a snapshot date comes from, in order: a non-zero override given
by the caller, the latest landed ECB reference-rate file of that date, or the
fixed fallback rate. The result has one row per snapshot date, so joining it
to provider rows is a join against a table whose size is bounded by the number
of snapshot dates, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import provider_pages
from ..operators.sources import best_available

# Rate used when neither an override nor an ECB file is available.
FALLBACK_EUR_USD = 1.14

# A <Cube currency='USD' rate='1.0928'/> element, either quote style, any spacing, either attribute order.
USD_CUBE = (r"""<Cube\s+(?:currency\s*=\s*['"]USD['"]\s+rate\s*=\s*['"]([0-9]+(?:\.[0-9]+)?)['"]"""
            r"""|rate\s*=\s*['"]([0-9]+(?:\.[0-9]+)?)['"]\s+currency\s*=\s*['"]USD['"])""")
# The time attribute of the enclosing <Cube time='2025-07-20'> element.
CUBE_TIME = r"""<Cube\s+time\s*=\s*['"]([^'"]*)['"]"""


def ecb_usd_rates(pages: DataFrame) -> DataFrame:
    """(page_id, snapshot_date, fetched_at, rate, rate_date) of every ECB page holding a USD rate."""
    ecb = provider_pages(pages, "ecb").select(
        "page_id", "snapshot_date", "fetched_at",
        F.concat(F.regexp_extract("body", USD_CUBE, 1), F.regexp_extract("body", USD_CUBE, 2)).alias("_rate"),
        F.regexp_extract("body", CUBE_TIME, 1).alias("_time"))
    return ecb.where(F.col("_rate") != "").select(
        "page_id", "snapshot_date", "fetched_at", F.col("_rate").cast("double").alias("rate"),
        F.try_to_date(F.nullif(F.col("_time"), F.lit("")), "yyyy-MM-dd").alias("rate_date"))


def eur_usd_rates(pages: DataFrame, override: float = 0.0) -> DataFrame:
    """One row per snapshot date found in ``pages``: rate, its source and the ECB rate date.

    The three sources (a non-zero override, the latest ECB page of the date,
    the fallback rate) are candidates with priorities 0, 1 and 2; the best
    available one wins per snapshot date. Page bodies are read of ECB pages only.
    """
    rate, source, priority = (float(override), "override", 0) if override else (FALLBACK_EUR_USD, "default", 2)
    candidates = pages.select("snapshot_date").distinct().select(
        "snapshot_date", F.lit(rate).alias("rate"), F.lit(source).alias("source"),
        F.lit(None).cast("date").alias("rate_date"), F.lit(priority).alias("priority"),
        F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("long").alias("page_id"))
    if not override:
        candidates = candidates.unionByName(
            ecb_usd_rates(pages).withColumns({"source": F.lit("ecb"), "priority": F.lit(1)}))
    best = best_available(candidates, ["snapshot_date"], latest=["fetched_at", "page_id"])
    return best.select("snapshot_date", "rate", "source", "rate_date")


def _sql_text(pattern: str) -> str:
    return pattern.replace("'", "''")


# The rate rules in plain SQL over the feed page table (no override), for cross-checking the DataFrame plan.
EUR_USD_RATES_SQL = f"""
WITH dates AS (SELECT DISTINCT snapshot_date FROM feed_pages),
ecb AS (
  SELECT page_id, snapshot_date, fetched_at,
         coalesce(nullif(regexp_extract(body, '{_sql_text(USD_CUBE)}', 1), ''),
                  nullif(regexp_extract(body, '{_sql_text(USD_CUBE)}', 2), '')) AS r,
         regexp_extract(body, '{_sql_text(CUBE_TIME)}', 1) AS t
  FROM feed_pages WHERE provider = 'ecb'),
best AS (
  SELECT snapshot_date, arg_max(r, (fetched_at, page_id)) AS r, arg_max(t, (fetched_at, page_id)) AS t
  FROM ecb WHERE r IS NOT NULL GROUP BY snapshot_date)
SELECT d.snapshot_date, coalesce(CAST(b.r AS DOUBLE), {FALLBACK_EUR_USD}) AS rate,
       CASE WHEN b.r IS NULL THEN 'default' ELSE 'ecb' END AS source,
       TRY_CAST(nullif(b.t, '') AS DATE) AS rate_date
FROM dates d LEFT JOIN best b ON d.snapshot_date = b.snapshot_date
"""
