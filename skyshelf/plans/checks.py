"""Build checks over a catalog: coverage counts and duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import SCOPE, STORED_COLUMNS
from ..session import write_report
from . import views


def catalog_coverage_report(catalog: DataFrame) -> DataFrame:
    """Per scope: row counts, unpriced and zero-priced rows, and the rows of each view.

    The three filter views are counted in the same pass; representatives need
    their per-family window and are joined on scope afterwards.
    """
    counts = catalog.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("price_hour").isNull()).alias("unpriced"),
        F.count_if(F.col("price_hour") == 0).alias("zero_priced"),
        F.count_if(F.col("net_gbitps").isNotNull()).alias("with_network"),
        F.count_if(F.col("accelerators") > 0).alias("accelerated"),
        F.count_if(F.col("instance").endswith("-tier1")).alias("tier1"),
        F.count_if(views.comparable_predicate()).alias("comparable"),
        F.count_if(views.accelerated_predicate()).alias("accel"),
        F.count_if(views.shared_predicate()).alias("shared"),
    )
    reps = views.family_representatives(catalog).groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("representatives"))
    out = counts.join(reps, SCOPE, "left")
    return out.select(*SCOPE, "rows", "unpriced", "zero_priced", "with_network", "accelerated", "tier1",
                      "comparable", F.coalesce("representatives", F.lit(0)).cast("long").alias("representatives"),
                      "accel", "shared")


def catalog_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Keys (scope, instance) with more than one row, and whether all copies are identical."""
    key = SCOPE + ["instance"]
    whole = F.struct(*[F.col(c) for c in STORED_COLUMNS])
    out = catalog.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("_kinds"))
    return out.where(F.col("copies") >= 2).select(*key, "copies", (F.col("_kinds") == 1).alias("identical"))


def require_consistent_keys(catalog: DataFrame) -> None:
    """Stop a publish when any key has copies that differ."""
    bad, path, count = write_report(catalog_duplicate_keys(catalog).where(~F.col("identical")), "differing-keys")
    if count:
        sample = ", ".join(f"{r.cloud}/{r.region}/{r.snapshot_date}/{r.instance}" for r in bad.take(5))
        raise ValueError(f"{count} catalog keys with differing copies, all listed in {path}: {sample}")


# Duplicate keys in plain SQL over the stored catalog table, for cross-checking the DataFrame plan.
CATALOG_DUPLICATE_KEYS_SQL = """
SELECT cloud, region, snapshot_date, instance, count(*) AS copies,
       count(DISTINCT (cloud, region, snapshot_date, instance, family, category, price_hour, ram_gib, vcpus,
                       vcpus_base, cores, processor_model, arch, net_gbitps, net_peak_gbitps, storage_gb,
                       storage_count, storage_is_ssd, storage_is_nvme, ebs_iops, ebs_gbitps, ebs_peak_iops,
                       ebs_peak_gbitps, accelerators, accelerator_model, accelerator_gib, is_current,
                       storage_read_iops, storage_write_iops, release_year, is_shared_family)) = 1 AS identical
FROM instance_catalog GROUP BY cloud, region, snapshot_date, instance HAVING count(*) >= 2
"""

CATALOG_COVERAGE_REPORT_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL},
accel AS ({views.ACCELERATED_INSTANCES_SQL}),
shared_rows AS ({views.SHARED_INSTANCES_SQL}),
counts AS (
  SELECT cloud, region, snapshot_date, count(*) AS rows, count(*) FILTER (WHERE price_hour IS NULL) AS unpriced,
         count(*) FILTER (WHERE price_hour = 0) AS zero_priced,
         count(*) FILTER (WHERE net_gbitps IS NOT NULL) AS with_network,
         count(*) FILTER (WHERE accelerators > 0) AS accelerated,
         count(*) FILTER (WHERE instance LIKE '%-tier1') AS tier1
  FROM instance_catalog GROUP BY cloud, region, snapshot_date),
per_view AS (
  SELECT cloud, region, snapshot_date, 'comparable' AS v FROM comparable
  UNION ALL SELECT cloud, region, snapshot_date, 'representatives' FROM representatives
  UNION ALL SELECT cloud, region, snapshot_date, 'accel' FROM accel
  UNION ALL SELECT cloud, region, snapshot_date, 'shared' FROM shared_rows),
view_counts AS (
  SELECT cloud, region, snapshot_date, count(*) FILTER (WHERE v = 'comparable') AS comparable,
         count(*) FILTER (WHERE v = 'representatives') AS representatives,
         count(*) FILTER (WHERE v = 'accel') AS accel, count(*) FILTER (WHERE v = 'shared') AS shared
  FROM per_view GROUP BY cloud, region, snapshot_date)
SELECT c.cloud, c.region, c.snapshot_date, c.rows, c.unpriced, c.zero_priced, c.with_network, c.accelerated, c.tier1,
       coalesce(v.comparable, 0) AS comparable, coalesce(v.representatives, 0) AS representatives,
       coalesce(v.accel, 0) AS accel, coalesce(v.shared, 0) AS shared
FROM counts c LEFT JOIN view_counts v
  ON c.cloud = v.cloud AND c.region = v.region AND c.snapshot_date = v.snapshot_date
"""
