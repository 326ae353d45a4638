"""The published catalog views.

* comparable: current, priced, accelerator-free general-purpose rows
* family representatives: one chosen row per family of the comparable slice
* accelerated: rows with an accelerator category and model
* shared: burstable or shared-core rows

Each cloud adds its own rule; rows of unknown clouds fall in no view. All views
are plain filters or one bounded window, so Catalyst pushes them into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import family_representatives as pick_representatives
from ..schema import CATALOG_COLUMNS, SCOPE, SLICE_COLUMNS

# Accelerator categories per cloud; every other cloud uses 'GPU'.
AWS_ACCEL_CATEGORIES = ["GPU instance", "FPGA Instances", "Machine Learning ASIC Instances",
                        "Media Accelerator Instances"]
GCP_ACCEL_CATEGORY = "Accelerator optimized"


def _shared_family() -> Column:
    return F.coalesce(F.col("is_shared_family"), F.lit(False))


def _cloud_rules(rules: dict[str, Column]) -> Column:
    expr = None
    for cloud, rule in rules.items():
        expr = F.when(F.col("cloud") == cloud, rule) if expr is None else expr.when(F.col("cloud") == cloud, rule)
    return expr.otherwise(F.lit(False))


def comparable_predicate() -> Column:
    """Row-level rule of the comparable slice; NULL in a tested column excludes the row."""
    base = (F.col("is_current") & F.col("price_hour").isNotNull() & (F.col("accelerators") == 0))
    inst, fam, cat = F.col("instance"), F.col("family"), F.col("category")
    same_base = F.col("vcpus_base") == F.col("vcpus")
    not_shared = ~_shared_family()
    rules = {
        "aws": same_base & ~inst.like("hpc%") & ~inst.like("%metal%") & ~cat.isin(*AWS_ACCEL_CATEGORIES),
        "gcp": same_base & (cat != GCP_ACCEL_CATEGORY) & ~inst.like("%metal%") & ~inst.like("ct%")
        & ~inst.like("tpu%"),
        "azure": same_base & ~cat.isin("GPU", "HPC") & ~fam.like("B%"),
        "stackit": (cat != "GPU") & not_shared,
        "ovh": not_shared,
        "oracle": (cat != "Bare metal") & not_shared,
        "hetzner": not_shared,
    }
    return F.coalesce(base & _cloud_rules(rules), F.lit(False))


def accelerated_predicate() -> Column:
    cat = F.col("category")
    rules = {"aws": cat.isin(*AWS_ACCEL_CATEGORIES), "gcp": cat == GCP_ACCEL_CATEGORY}
    for cloud in ("azure", "stackit", "ovh", "oracle", "hetzner"):
        rules[cloud] = cat == "GPU"
    return F.coalesce(F.col("accelerator_model").isNotNull() & _cloud_rules(rules), F.lit(False))


def shared_predicate() -> Column:
    differs = F.col("vcpus_base") != F.col("vcpus")
    rules = {"aws": differs, "gcp": differs, "azure": F.col("family").like("B%")}
    for cloud in ("stackit", "ovh", "oracle", "hetzner"):
        rules[cloud] = _shared_family()
    return F.coalesce(_cloud_rules(rules), F.lit(False))


def comparable_rows(catalog: DataFrame) -> DataFrame:
    """Comparable rows with every stored column kept."""
    return catalog.where(comparable_predicate())


def comparable_instances(catalog: DataFrame) -> DataFrame:
    """The comparable slice: scope, then the 22 slice columns."""
    return comparable_rows(catalog).select(*SCOPE, *SLICE_COLUMNS)


def representative_rows(catalog: DataFrame, threshold: float = 1.1) -> DataFrame:
    """Family representatives of the comparable slice, with every stored column kept."""
    return pick_representatives(comparable_rows(catalog), SCOPE + ["family"], "price_hour", threshold)


def family_representatives(catalog: DataFrame, threshold: float = 1.1) -> DataFrame:
    return representative_rows(catalog, threshold).select(*SCOPE, *SLICE_COLUMNS)


def accelerated_instances(catalog: DataFrame) -> DataFrame:
    return catalog.where(accelerated_predicate()).select(*SCOPE, *CATALOG_COLUMNS)


def shared_instances(catalog: DataFrame) -> DataFrame:
    return catalog.where(shared_predicate()).select(*SCOPE, *CATALOG_COLUMNS)


# The comparable slice in plain SQL over the stored catalog table, for cross-checking the DataFrame plan.
COMPARABLE_INSTANCES_SQL = """
SELECT cloud, region, snapshot_date, instance, family, category, price_hour, release_year, ram_gib, vcpus, cores,
       processor_model, arch, net_gbitps, net_peak_gbitps, storage_gb, storage_count, storage_read_iops,
       storage_write_iops, storage_is_ssd, storage_is_nvme, ebs_iops, ebs_gbitps, ebs_peak_iops, ebs_peak_gbitps
FROM instance_catalog
WHERE is_current AND price_hour IS NOT NULL AND accelerators = 0 AND (
     (cloud = 'aws' AND vcpus_base = vcpus AND instance NOT LIKE 'hpc%' AND instance NOT LIKE '%metal%'
      AND category NOT IN ('GPU instance', 'FPGA Instances', 'Machine Learning ASIC Instances',
                           'Media Accelerator Instances'))
  OR (cloud = 'gcp' AND vcpus_base = vcpus AND category <> 'Accelerator optimized' AND instance NOT LIKE '%metal%'
      AND instance NOT LIKE 'ct%' AND instance NOT LIKE 'tpu%')
  OR (cloud = 'azure' AND vcpus_base = vcpus AND category NOT IN ('GPU', 'HPC') AND family NOT LIKE 'B%')
  OR (cloud = 'stackit' AND category <> 'GPU' AND NOT coalesce(is_shared_family, false))
  OR (cloud = 'ovh' AND NOT coalesce(is_shared_family, false))
  OR (cloud = 'oracle' AND category <> 'Bare metal' AND NOT coalesce(is_shared_family, false))
  OR (cloud = 'hetzner' AND NOT coalesce(is_shared_family, false)))
"""

_ALL_COLUMNS_SQL = ", ".join(["cloud", "region", "snapshot_date"] + CATALOG_COLUMNS)
_SLICE_COLUMNS_SQL = ", ".join(["cloud", "region", "snapshot_date"] + SLICE_COLUMNS)

ACCELERATED_INSTANCES_SQL = f"""
SELECT {_ALL_COLUMNS_SQL} FROM instance_catalog
WHERE accelerator_model IS NOT NULL AND (
     (cloud = 'aws' AND category IN ('GPU instance', 'FPGA Instances', 'Machine Learning ASIC Instances',
                                     'Media Accelerator Instances'))
  OR (cloud = 'gcp' AND category = 'Accelerator optimized')
  OR (cloud IN ('azure', 'stackit', 'ovh', 'oracle', 'hetzner') AND category = 'GPU'))
"""

SHARED_INSTANCES_SQL = f"""
SELECT {_ALL_COLUMNS_SQL} FROM instance_catalog
WHERE (cloud IN ('aws', 'gcp') AND vcpus_base <> vcpus) OR (cloud = 'azure' AND family LIKE 'B%')
   OR (cloud IN ('stackit', 'ovh', 'oracle', 'hetzner') AND is_shared_family)
"""

# Representatives: rank by vCPUs, price, name; the second wins when its bandwidth per dollar is > 1.1x.
REPRESENTATIVES_CTE_SQL = f"""
comparable AS ({COMPARABLE_INSTANCES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cloud, region, snapshot_date, family
                               ORDER BY vcpus DESC NULLS LAST, price_hour ASC NULLS LAST, instance ASC) AS rn,
         net_gbitps / nullif(price_hour, 0) AS per_usd
  FROM comparable),
pairs AS (
  SELECT cloud, region, snapshot_date, family, max(CASE WHEN rn = 1 THEN per_usd END) AS v1,
         max(CASE WHEN rn = 2 THEN per_usd END) AS v2
  FROM ranked WHERE rn <= 2 GROUP BY cloud, region, snapshot_date, family),
representatives AS (
  SELECT r.* EXCLUDE (rn, per_usd) FROM ranked r JOIN pairs p
    ON r.cloud = p.cloud AND r.region = p.region AND r.snapshot_date = p.snapshot_date AND r.family = p.family
  WHERE r.rn = CASE WHEN coalesce(CASE WHEN p.v1 = 0 THEN p.v2 > 0 ELSE p.v2 / p.v1 > 1.1 END, false)
                    THEN 2 ELSE 1 END)
"""

FAMILY_REPRESENTATIVES_SQL = f"""
WITH {REPRESENTATIVES_CTE_SQL}
SELECT {_SLICE_COLUMNS_SQL} FROM representatives
"""
