"""Landed feed pages: JSON and XML documents fetched from provider APIs.

Each page is one row of ``feed_pages`` (page_id, provider, feed, region,
snapshot_date, fetched_at, url, body). Bodies are parsed JVM-side with
``from_json`` against an explicit schema whose leaves are strings, so numbers
sent as text, truncated pages and nulls inside records never fail a task: a
page that does not parse, or lacks the expected top-level array, simply yields
no records. Every record keeps (page_id, fetched_at, entry_pos) so that the
"first wins" and "last wins" rules of the provider jobs can be applied with a
partial aggregate instead of relying on input order.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGE_COLUMNS = ["page_id", "provider", "feed", "region", "snapshot_date", "fetched_at", "url"]
# Pages are ordered by fetch time, then page id; records inside a page by array position.
PAGE_ORDER = ["fetched_at", "page_id"]

# Body schemas of each provider feed. Leaves are strings so that any JSON scalar
# (number, text, boolean) survives and is cast by the job that reads it.
STACKIT_SCHEMA = (
    "lastUpdatedAt string, services array<struct<region:string, category:string, price:string, "
    "deprecated:string, attributes:struct<flavor:string, hardware:string, vCPU:string, ram:string, "
    "metro:string, cpuOverprovisioning:string>>>"
)
OVH_SCHEMA = (
    "catalogId string, locale struct<currencyCode:string>, addons array<struct<invoiceName:string, "
    "product:string, planCode:string, pricings:array<struct<price:string>>, blobs:struct<"
    "tags:array<string>, commercial:struct<brick:string, brickSubtype:string>, technical:struct<"
    "cpu:struct<type:string, model:string, cores:string, threads:string>, memory:struct<size:string>, "
    "bandwidth:struct<level:string>, gpu:struct<model:string, number:string, memory:struct<size:string>>, "
    "storage:struct<disks:array<struct<number:string, capacity:string, technology:string, iops:string>>>>>>>"
)
ORACLE_SCHEMA = (
    "items array<struct<partNumber:string, displayName:string, currencyCodeLocalizations:array<struct<"
    "currencyCode:string, prices:array<struct<model:string, value:string>>>>>>"
)
HETZNER_SCHEMA = (
    "server_types array<struct<name:string, cpu_type:string, architecture:string, cores:string, "
    "memory:string, disk:string, deprecated:string, deprecation:string, prices:array<struct<"
    "location:string, price_hourly:struct<net:string, gross:string>>>>>"
)
TIMELINE_SCHEMA = "instances array<struct<instance_type:string, release_month:string, release_year:string>>"

# provider -> (feed, body schema, name of the top-level array holding the records)
FEED_LAYOUTS = {
    "stackit": ("price_list", STACKIT_SCHEMA, "services"),
    "ovh": ("price_list", OVH_SCHEMA, "addons"),
    "oracle": ("price_list", ORACLE_SCHEMA, "items"),
    "hetzner": ("price_list", HETZNER_SCHEMA, "server_types"),
    "aws": ("release_timeline", TIMELINE_SCHEMA, "instances"),
}


def read_feed_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, "feed_pages.parquet"))


def provider_pages(pages: DataFrame, provider: str, feed: str | None = None) -> DataFrame:
    """Pages of one provider (and feed); exact, case-sensitive match."""
    cond = F.col("provider") == provider
    if feed is not None:
        cond = cond & (F.col("feed") == feed)
    return pages.where(cond)


def parsed_pages(pages: DataFrame, provider: str) -> DataFrame:
    """Page columns plus ``doc``: the body parsed with the provider's schema (NULL fields if malformed)."""
    feed, schema, _ = FEED_LAYOUTS[provider]
    rows = provider_pages(pages, provider, feed)
    return rows.select(*PAGE_COLUMNS, F.from_json("body", schema).alias("doc"))


def feed_records(pages: DataFrame, provider: str, doc_fields: dict[str, str] | None = None) -> DataFrame:
    """One row per element of the page's record array: page columns, entry_pos and ``e``.

    Pages whose body does not parse as the provider's document, or whose record
    array is missing, give no rows. ``doc_fields`` maps output names to paths of
    page-level fields to keep beside each record (one parse per page).
    """
    _, _, array_field = FEED_LAYOUTS[provider]
    docs = parsed_pages(pages, provider).where(F.col(f"doc.{array_field}").isNotNull())
    extra = [F.col(f"doc.{path}").alias(name) for name, path in (doc_fields or {}).items()]
    exploded = docs.select(*PAGE_COLUMNS, *extra, F.posexplode(f"doc.{array_field}").alias("entry_pos", "e"))
    return exploded.withColumn("entry_pos", F.col("entry_pos").cast("long"))


def as_number(c: Column) -> Column:
    """A JSON scalar given as text, parsed as DOUBLE; NULL when it is not a number."""
    return F.trim(c).try_cast("double")


def as_long(c: Column) -> Column:
    """A JSON integer given as text; a whole-valued decimal like '4.0' also counts."""
    d = as_number(c)
    return F.when(d == F.floor(d), d.cast("long"))


def as_bool(c: Column) -> Column:
    """JSON true/false given as text; anything else is NULL."""
    t = F.lower(F.trim(c))
    return F.when(t == "true", F.lit(True)).when(t == "false", F.lit(False))
