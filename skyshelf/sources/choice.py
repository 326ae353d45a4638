"""Choosing which landed or stored pages a provider build reads.

A page may be landed, kept from an earlier download, or part of a frozen snapshot. First it is judged whether a page
is usable; then each scope (provider, feed, region, snapshot date) takes its best source that has a usable page. A
scope without one has no pages, which is an empty input for the builds and not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sources import best_available
from .feeds import PAGE_COLUMNS
from .validation import record_count

PAGE_SCOPE = ["provider", "feed", "region", "snapshot_date"]
#: Sources of pages, the best first.
SOURCES = ["landed", "cache", "snapshot"]


def all_pages(landed: DataFrame, copies: DataFrame) -> DataFrame:
    """Landed pages and stored copies in one layout, with their ``source``; copies keep their id as ``page_id``."""
    stored = copies.where(F.col("source").isin(*SOURCES[1:])).withColumnsRenamed(
        {"copy_id": "page_id", "stored_at": "fetched_at"})
    columns = [*PAGE_COLUMNS, "body", "source"]
    return landed.withColumn("source", F.lit(SOURCES[0])).select(*columns).union(stored.select(*columns))


def best_pages(landed: DataFrame, copies: DataFrame) -> DataFrame:
    """``provider, feed, region, snapshot_date, source, page_id, records`` of the usable pages of each scope's best source.

    A page is usable if its body parses and holds the array of its provider; ``records`` is the array's length.
    Bodies are read once and never shuffled.
    """
    usable = all_pages(landed, copies).select(*PAGE_SCOPE, "source", "page_id", record_count().alias("records"))
    usable = usable.where(F.col("records").isNotNull())
    priority = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    return best_available(usable.withColumn("priority", priority), PAGE_SCOPE).drop("priority")


def source_report(landed: DataFrame, copies: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every scope found in either table with its source, pages and records; the source is NULL without a usable page."""
    scopes = all_pages(landed, copies).select(*PAGE_SCOPE).distinct()
    found = chosen.groupBy(*PAGE_SCOPE).agg(
        F.first("source").alias("source"), F.count("*").alias("pages"), F.sum("records").alias("records"))
    none = F.lit(0).cast("long")
    return scopes.join(found, PAGE_SCOPE, "left").select(
        *PAGE_SCOPE, "source", F.coalesce("pages", none).alias("pages"), F.coalesce("records", none).alias("records"))


def chosen_pages(landed: DataFrame, copies: DataFrame) -> DataFrame:
    """The pages of each scope's best source in the layout of the landed pages, as input for the provider builds."""
    best = best_pages(landed, copies).select("source", "page_id")
    return all_pages(landed, copies).join(best, ["source", "page_id"], "left_semi").select(*PAGE_COLUMNS, "body")
