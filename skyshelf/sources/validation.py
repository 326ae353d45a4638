"""Validation of landed feed pages: parse status and record counts, with a quarantine of bad pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..providers.fx import USD_CUBE
from .feeds import FEED_LAYOUTS

STATUS_COLUMNS = ["page_id", "provider", "snapshot_date", "status", "records"]


def record_count() -> Column:
    """Length of the provider's record array, or NULL when the body does not fit its schema."""
    out = None
    for provider, (_, schema, array_field) in FEED_LAYOUTS.items():
        doc = F.from_json(F.col("body"), schema)
        n = F.size(doc[array_field])
        if provider == "ovh":
            n = F.when(doc["locale"]["currencyCode"].isNotNull(), n)
        n = F.when(doc[array_field].isNotNull(), n)
        cond = F.col("provider") == provider
        out = F.when(cond, n) if out is None else out.when(cond, n)
    ecb = F.when(F.col("body").rlike(USD_CUBE), F.lit(1))
    return out.when(F.col("provider") == "ecb", ecb).cast("long")


def _currency() -> Column:
    _, schema, _ = FEED_LAYOUTS["ovh"]
    return F.when(F.col("provider") == "ovh", F.from_json(F.col("body"), schema)["locale"]["currencyCode"])


def validate_pages(pages: DataFrame) -> DataFrame:
    """One row per page: status (malformed, wrong_currency, duplicate or ok) and record count.

    A duplicate is a page whose provider, url and body equal those of an
    earlier-fetched page. Bodies are compared by their SHA-256 digest, and the
    earliest page of each digest is found with a partial aggregate, so no body
    is shuffled or sorted.
    """
    checked = pages.select("page_id", "provider", "url", "snapshot_date", "fetched_at",
                           F.sha2(F.col("body"), 256).alias("digest"), record_count().alias("records"),
                           _currency().alias("currency"))
    firsts = checked.groupBy("provider", "url", "digest").agg(
        F.min(F.struct("fetched_at", "page_id")).alias("first"))
    joined = checked.join(firsts, ["provider", "url", "digest"], "left")
    status = (F.when(F.col("records").isNull(), F.lit("malformed"))
              .when((F.col("provider") == "ovh") & ~F.coalesce(F.col("currency") == "EUR", F.lit(False)),
                    F.lit("wrong_currency"))
              .when(F.col("first.page_id") != F.col("page_id"), F.lit("duplicate"))
              .otherwise(F.lit("ok")))
    return joined.select("page_id", "provider", "snapshot_date", status.alias("status"), "records")


def quarantine(pages: DataFrame, statuses: DataFrame, path: str) -> None:
    """Write every page whose status is not ok, with its status, to a Parquet table at ``path``."""
    bad = statuses.where(F.col("status") != "ok").select("page_id", "status", "records")
    pages.join(bad, "page_id").write.mode("overwrite").parquet(path)


def _validation_sql() -> str:
    counts = []
    for provider, (_, _, array_field) in FEED_LAYOUTS.items():
        arr = f"json_extract(body, '$.{array_field}')"
        n = f"CASE WHEN json_valid(body) AND json_type({arr}) = 'ARRAY' THEN json_array_length({arr}) END"
        if provider == "ovh":
            cur = "json_extract(body, '$.locale.currencyCode')"
            n = (f"CASE WHEN json_valid(body) AND {cur} IS NOT NULL AND json_type({cur}) <> 'NULL' "
                 f"THEN {n} END")
        counts.append(f"WHEN '{provider}' THEN {n}")
    usd = USD_CUBE.replace("'", "''")
    return f"""
WITH checked AS (
  SELECT page_id, provider, url, snapshot_date, fetched_at, md5(body) AS digest,
         CAST(CASE provider {" ".join(counts)}
              WHEN 'ecb' THEN CASE WHEN regexp_matches(body, '{usd}') THEN 1 END END AS BIGINT) AS records,
         CASE WHEN provider = 'ovh' AND json_valid(body) THEN json_extract_string(body, '$.locale.currencyCode') END
           AS currency
  FROM feed_pages),
firsts AS (
  SELECT provider, url, digest, arg_min(page_id, (fetched_at, page_id)) AS first_page
  FROM checked GROUP BY provider, url, digest)
SELECT c.page_id, c.provider, c.snapshot_date,
       CASE WHEN c.records IS NULL THEN 'malformed'
            WHEN c.provider = 'ovh' AND NOT coalesce(c.currency = 'EUR', false) THEN 'wrong_currency'
            WHEN f.first_page <> c.page_id THEN 'duplicate' ELSE 'ok' END AS status,
       c.records
FROM checked c JOIN firsts f ON c.provider = f.provider AND c.url = f.url AND c.digest = f.digest
"""


# Page validation in plain SQL with JSON functions over the feed page table, for cross-checking the DataFrame plan.
VALIDATION_SQL = _validation_sql()
