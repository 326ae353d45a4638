"""Google Cloud: machine types, billing SKUs and documentation tables become catalog rows.

Machine types are listed per zone; a region offers a type when any of its
zones does, and the specs come from the first record of the name. Prices are
assembled from per-family unit rates (core, RAM, local SSD, GPU) of the
region's on-demand SKUs, so a type is priced NULL whenever a needed rate is
missing. A type whose Tier_1 bandwidth exceeds its default gets a second
'-tier1' row priced with the matching hourly fee (an equi-join on series and
bandwidth, then the greatest vCPU threshold not above the type's vCPUs).
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, write_report
from ..sources.html_pages import written_page_elements
from .common import first_per_key, last_per_key, to_catalog

log = logging.getLogger(__name__)

#: Ways of paying for a machine type.
USAGE_TYPES = ["OnDemand", "Preemptible", "Commit1Yr", "Commit3Yr"]
SHARED_CORE_SIZES = ["nano", "micro", "small", "medium", "large"]
DEPRECATED_STATES = ["DEPRECATED", "OBSOLETE", "DELETED"]

# Category rules, first match wins, on the lower-cased name.
MEMORY_CONTAINS = ["highmem", "megamem", "ultramem"]
MEMORY_PREFIXES = ["m1-", "m2-", "m3-", "m4-", "x4-"]
COMPUTE_PREFIXES = ["c2-", "c2d-", "c3-", "c3d-", "c4-", "c4a-", "c4d-", "h3-"]
ACCELERATOR_PREFIXES = ["a2-", "a3-", "a4-", "a4x-", "g2-", "g4-"]
STORAGE_PREFIXES = ["z3-"]

# Local SSD: disk GiB and IOPS. Titanium series scale per 375 GiB; z3 per disk;
# the others follow a stepped table by disk count.
LOCAL_SSD_GIB = 375
Z3_DISK_GIB, Z3_METAL_DISK_GIB, C4_METAL_DISK_GIB = 3000, 6000, 3000
TITANIUM_SERIES = ["c4", "c4a", "c4d", "g4", "h4d"]
TITANIUM_IOPS_PER_375 = (150000, 75000)
Z3_IOPS_PER_DISK = (750000, 500000)
IOPS_BY_DISKS = [(1, 170000, 90000), (2, 340000, 180000), (3, 510000, 270000), (4, 680000, 360000),
                 (8, 680000, 360000), (16, 1600000, 800000), (24, 2400000, 1200000), (32, 3200000, 1600000)]

# Billing SKU descriptions that are never part of an on-demand core, RAM, SSD or GPU rate.
PRICE_SKIP = ["sole tenancy", "sole-tenancy", "premium", "reserved", "reservation", "commitment", "sustained",
              "custom", "dws", "vm state", "upgrade", "flex start", "calendar mode", "defined duration"]
# SKU group phrases that name a category instead of a series.
LEGACY_GROUPS = [("compute optimized", "C2"), ("compute-optimized", "C2"), ("memory optimized", "M1M2"),
                 ("memory-optimized", "M1M2"), ("n1 predefined", "N1")]
# Machine-name series whose rate key differs from the upper-cased series.
SERIES_KEY_ALIAS = [("M1", "M1M2"), ("M2", "M1M2")]
HOURS_PER_MONTH = 730.0

# Architecture fallback when the API gives none; series without SMT.
ARM_SERIES = ["t2a", "c4a", "a4", "a4x"]
NO_SMT_SERIES = ["t2d", "h3"]
# Sustained vCPUs of shared-core types.
SHARED_CORE_BASE = [("e2-micro", 0.25), ("e2-small", 0.5), ("e2-medium", 1.0), ("f1-micro", 0.2),
                    ("g1-small", 0.5)]
# CPU platform per series.
CPU_PLATFORM = [
    ("n1", "Intel Skylake"), ("n2", "Intel Cascade Lake, Ice Lake"), ("n2d", "AMD EPYC Rome, Milan"),
    ("n4", "Intel Emerald Rapids"), ("n4a", "Google Axion"), ("n4d", "AMD EPYC Turin"),
    ("e2", "Intel/AMD (variable)"), ("t2d", "AMD EPYC Milan"), ("t2a", "Ampere Altra"),
    ("c2", "Intel Cascade Lake"), ("c2d", "AMD EPYC Milan"), ("c3", "Intel Sapphire Rapids"),
    ("c3d", "AMD EPYC Genoa"), ("c4", "Intel Emerald Rapids, Granite Rapids"), ("c4a", "Google Axion"),
    ("c4d", "AMD EPYC Turin"), ("h3", "Intel Sapphire Rapids"), ("h4d", "AMD EPYC Turin"),
    ("m1", "Intel Skylake, Broadwell"), ("m2", "Intel Cascade Lake"), ("m3", "Intel Ice Lake"),
    ("x4", "Intel Sapphire Rapids"), ("a2", "Intel Cascade Lake"), ("a3", "Intel Sapphire Rapids"),
    ("a4", "Intel Emerald Rapids"), ("a4x", "NVIDIA Grace"), ("g2", "Intel Cascade Lake"),
    ("g4", "AMD EPYC Turin"), ("z3", "Intel Sapphire Rapids"),
]
# General-availability date per series: (year, month), or (year, None) when only the year is known.
GA_DATE = [
    ("n1", 2015, None), ("f1", 2013, None), ("g1", 2013, None), ("c2", 2019, 8), ("n2", 2019, 9),
    ("e2", 2020, 3), ("n2d", 2020, 4), ("m1", 2018, None), ("m2", 2020, None), ("a2", 2021, 3),
    ("c2d", 2021, 9), ("t2d", 2021, 11), ("t2a", 2022, 10), ("m3", 2022, 10), ("c3", 2023, 5),
    ("g2", 2023, 5), ("h3", 2023, 8), ("a3", 2023, 9), ("c3d", 2023, 10), ("z3", 2023, 11),
    ("n4", 2024, 5), ("c4", 2024, 8), ("c4a", 2024, 10), ("x4", 2024, None), ("c4d", 2025, 6),
    ("h4d", 2025, None), ("m4", 2025, None), ("n4a", 2025, None), ("n4d", 2025, None), ("c4n", 2025, None),
    ("a4", 2025, None), ("a4x", 2025, None), ("g4", 2025, None),
]
# Memory per accelerator in GiB, by accelerator type.
ACCELERATOR_GIB = [
    ("nvidia-gb300", 288), ("nvidia-gb200", 186), ("nvidia-b200", 180), ("nvidia-h200-141gb", 141),
    ("nvidia-h100-80gb", 80), ("nvidia-h100-mega-80gb", 80), ("nvidia-a100-80gb", 80), ("nvidia-tesla-a100", 40),
    ("nvidia-l4", 24), ("nvidia-rtx-pro-6000", 96), ("ct3", 32), ("ct3p", 32), ("ct5l", 16), ("ct5lp", 16),
    ("ct5p", 95), ("ct6e", 32), ("tpu7x", 192),
]
# On-demand GPU SKU description (without its region suffix) per accelerator type.
GPU_SKU = [
    ("nvidia-tesla-a100", "Nvidia Tesla A100 GPU"), ("nvidia-a100-80gb", "Nvidia Tesla A100 80GB GPU"),
    ("nvidia-h100-80gb", "Nvidia H100 80GB GPU"), ("nvidia-h200-141gb", "H200 141GB GPU"),
    ("nvidia-l4", "Nvidia L4 GPU"), ("nvidia-rtx-pro-6000", "RTX 6000 96GB"),
]
# Display name per accelerator type; other types keep their type name.
ACCELERATOR_MODEL = [
    ("nvidia-tesla-a100", "NVIDIA A100"), ("nvidia-a100-80gb", "NVIDIA A100"), ("nvidia-h100-80gb", "NVIDIA H100"),
    ("nvidia-h100-mega-80gb", "NVIDIA H100"), ("nvidia-h200-141gb", "NVIDIA H200"), ("nvidia-b200", "NVIDIA B200"),
    ("nvidia-gb200", "NVIDIA GB200"), ("nvidia-gb300", "NVIDIA GB300"), ("nvidia-l4", "NVIDIA L4"),
    ("nvidia-rtx-pro-6000", "NVIDIA RTX PRO 6000"), ("ct3", "Google TPU v3"), ("ct3p", "Google TPU v3"),
    ("ct5l", "Google TPU v5e"), ("ct5lp", "Google TPU v5e"), ("ct5p", "Google TPU v5p"), ("ct6e", "Google TPU v6e"),
    ("tpu7x", "Google TPU v7"),
]

# Network table header phrases, by priority, for the default egress column.
DEFAULT_NET_HEADERS = ["default egress", "maximum egress", "maximum network", "network bandwidth"]
TIER1_SECTION = "tier_1_networking"
# The region whose fees that section lists.
TIER1_REGION = "us-central1"

MACHINE_COLUMNS = ["region", "snapshot_date", "name", "vcpus", "ram_gib", "is_shared", "architecture", "is_current",
                   "accelerator_type", "accelerator_count", "local_ssd_count", "ssd_nvme"]


def _lookup(value: Column, pairs) -> Column:
    out = None
    for key, result in pairs:
        out = F.when(value == key, F.lit(result)) if out is None else out.when(value == key, F.lit(result))
    return out


def series_of(name: Column) -> Column:
    return F.substring_index(name, "-", 1)


def machine_types(types: DataFrame) -> DataFrame:
    """Machine types offered per (region, snapshot), with specs from the first record of each name."""
    rows = types.where(~F.col("name").contains("custom")).withColumn(
        "region", F.regexp_replace(F.regexp_replace(F.col("zone_key"), "^zones/", ""), "-[^-]*$", ""))
    offered = rows.select("region", "snapshot_date", "name").distinct()
    specs = first_per_key(rows.drop("region"), ["snapshot_date", "name"], ["zone_key", "pos"])
    first_acc = F.get(F.col("accelerators"), 0)
    deprecated = F.coalesce(F.col("deprecated_state").isin(*DEPRECATED_STATES), F.lit(False))
    return offered.join(specs, ["snapshot_date", "name"]).select(
        "region", "snapshot_date", "name", F.col("guest_cpus").alias("vcpus"),
        (F.col("memory_mb") / 1024.0).alias("ram_gib"), F.col("is_shared_cpu").alias("is_shared"), "architecture",
        (~deprecated).alias("is_current"), first_acc["guest_accelerator_type"].alias("accelerator_type"),
        F.coalesce(first_acc["guest_accelerator_count"], F.lit(0).cast("long")).alias("accelerator_count"),
        F.coalesce(F.col("bundled_local_ssds.partition_count"), F.lit(0).cast("long")).alias("local_ssd_count"),
        F.when(F.col("bundled_local_ssds").isNotNull(),
               F.col("bundled_local_ssds.default_interface") == "NVME").alias("ssd_nvme"))


def family_of(name: Column) -> Column:
    """The name without its size token: first all-digit token, else digits+letter, else a size word."""
    toks = F.split(name, "-")

    def first(pred):
        return F.nullif(F.array_position(F.transform(toks, pred), True), F.lit(0))

    idx = F.coalesce(first(lambda t: t.rlike("^[0-9]+$")), first(lambda t: t.rlike("^[0-9]+[a-z]$")),
                     first(lambda t: t.isin(*SHARED_CORE_SIZES)))
    kept = F.array_join(F.filter(toks, lambda t, i: i != idx - 1), "-")
    return F.when(idx.isNull(), name).otherwise(kept)


def category_of(name: Column) -> Column:
    low = F.lower(name)

    def any_of(preds):
        out = F.lit(False)
        for p in preds:
            out = out | p
        return out

    memory = any_of([low.contains(x) for x in MEMORY_CONTAINS] + [low.startswith(p) for p in MEMORY_PREFIXES])
    compute = any_of([low.startswith(p) for p in COMPUTE_PREFIXES] + [low.contains("highcpu")])
    accel = any_of([low.startswith(p) for p in ACCELERATOR_PREFIXES])
    storage = any_of([low.startswith(p) for p in STORAGE_PREFIXES])
    return (F.when(memory, F.lit("Memory optimized")).when(compute, F.lit("Compute optimized"))
            .when(accel, F.lit("Accelerator optimized")).when(storage, F.lit("Storage optimized"))
            .otherwise(F.lit("General purpose")))


def family_category(types: DataFrame) -> DataFrame:
    names = types.select("name").distinct()
    return names.select("name", series_of(F.col("name")).alias("series"), family_of(F.col("name")).alias("family"),
                        category_of(F.col("name")).alias("category"))


def local_ssd_columns(name: Column, count: Column) -> list[Column]:
    series = series_of(name)
    metal = name.contains("metal")
    disk = (F.when(series == "z3", F.when(metal, F.lit(Z3_METAL_DISK_GIB)).otherwise(F.lit(Z3_DISK_GIB)))
            .when(metal & series.isin("c4", "c4d"), F.lit(C4_METAL_DISK_GIB)).otherwise(F.lit(LOCAL_SSD_GIB)))
    gb = count * disk
    units = F.floor(gb / LOCAL_SSD_GIB)
    step = None
    for n, r, w in IOPS_BY_DISKS:
        step = (F.when(count >= n, F.struct(F.lit(r).alias("r"), F.lit(w).alias("w"))) if step is None
                else F.when(count >= n, F.struct(F.lit(r).alias("r"), F.lit(w).alias("w"))).otherwise(step))
    step = F.coalesce(step, F.struct(F.lit(IOPS_BY_DISKS[0][1]).alias("r"), F.lit(IOPS_BY_DISKS[0][2]).alias("w")))
    read = (F.when(series == "z3", count * Z3_IOPS_PER_DISK[0])
            .when(series.isin(*TITANIUM_SERIES), units * TITANIUM_IOPS_PER_375[0]).otherwise(step["r"]))
    write = (F.when(series == "z3", count * Z3_IOPS_PER_DISK[1])
             .when(series.isin(*TITANIUM_SERIES), units * TITANIUM_IOPS_PER_375[1]).otherwise(step["w"]))
    return [gb.cast("long").alias("storage_gb"), count.cast("long").alias("storage_count"),
            read.cast("long").alias("storage_read_iops"), write.cast("long").alias("storage_write_iops")]


def local_ssd(types: DataFrame) -> DataFrame:
    m = machine_types(types).where(F.col("local_ssd_count") > 0)
    return m.select("region", "snapshot_date", "name", *local_ssd_columns(F.col("name"), F.col("local_ssd_count")))


def _group_key(group: Column) -> Column:
    g = F.lower(F.trim(group))
    return F.coalesce(_lookup(g, LEGACY_GROUPS), F.nullif(F.upper(F.substring_index(g, " ", 1)), F.lit("")))


def _listed_rates(skus: DataFrame, usage_types: list[str]) -> DataFrame:
    """Each hourly rate in each region it holds in, with its usage type, kind (core, ram, ssd or gpu) and key."""
    low = F.lower(F.col("description"))
    skip = F.lit(False)
    for phrase in PRICE_SKIP:
        skip = skip | low.contains(phrase)
    kept = skus.where(F.col("category.usage_type").isin(*usage_types) & ~skip)
    last_info = F.try_element_at(F.col("pricing_info"), F.lit(-1))
    tier = F.get(last_info["tiered_rates"], 0)
    rate = F.when(tier["currency_code"] == "USD",
                  F.coalesce(tier["units"], F.lit(0)).cast("double") + F.coalesce(tier["nanos"], F.lit(0)) / 1e9)
    base = F.trim(F.regexp_replace(F.col("description"), r"(?i)\s+running in .*$", ""))
    ssd_group = F.regexp_extract(base, r"(?i)^(.*?)\s*(instance\s+)?local ssd$", 1)
    is_ssd = base.rlike(r"(?i)local ssd$")
    res_match = F.regexp_extract(base, r"(?i)^(.*?)\s*(instance\s+)?(core|ram)$", 3)
    res_group = F.regexp_extract(base, r"(?i)^(.*?)\s*(instance\s+)?(core|ram)$", 1)
    compute = F.col("category.resource_family") == "Compute"
    kind = (F.when(low == "ssd backed local storage", F.lit("ssd"))
            .when(F.col("category.resource_group") == "GPU", F.lit("gpu"))
            .when(compute & is_ssd, F.lit("ssd"))
            .when(compute & (res_match != ""), F.lower(res_match)))
    key = (F.when(low == "ssd backed local storage", F.lit("_default"))
           .when(F.col("category.resource_group") == "GPU", base)
           .when(compute & is_ssd, _group_key(ssd_group))
           .when(compute & (res_match != ""), _group_key(res_group)))
    rows = kept.select(F.explode("service_regions").alias("region"), "snapshot_date", "pos", "category.usage_type",
                       kind.alias("kind"), key.alias("key"), rate.alias("rate"))
    return rows.where(F.col("kind").isNotNull() & F.col("key").isNotNull() & F.col("rate").isNotNull())


def unit_rates(skus: DataFrame) -> DataFrame:
    """On-demand hourly rates per (region, snapshot_date, kind, key); kind is core, ram, ssd or gpu."""
    rows = _listed_rates(skus, ["OnDemand"]).drop("usage_type")
    return last_per_key(rows, ["region", "snapshot_date", "kind", "key"], ["pos"]).select(
        "region", "snapshot_date", "kind", "key", "rate")


def _numbers(cell: Column) -> Column:
    text = F.replace(cell, F.lit(","), F.lit(""))
    return F.nullif(F.regexp_extract(text, r"([0-9]+(?:\.[0-9]+)?)", 1), F.lit("")).cast("double")


def network_bandwidth(doc_pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Default and Tier_1 egress Gbit/s per (snapshot_date, machine_type) from the docs tables."""
    el = (elements if elements is not None else written_page_elements(doc_pages, "gcp")).where(
        F.col("kind") == "tr")
    has_machine = F.exists(F.col("cells"), lambda c: F.lower(c).contains("machine type"))
    heads = el.where((F.col("row_idx") <= 1) & has_machine).groupBy("page_id", "table_idx").agg(
        F.min_by(F.struct("row_idx", "cells"), F.col("row_idx")).alias("h"))

    def first_idx(cells, pred):
        return F.nullif(F.array_position(F.transform(cells, pred), True), F.lit(0))

    hc = F.col("h.cells")
    default_idx = F.coalesce(*[first_idx(hc, (lambda p: (lambda c: F.lower(c).contains(p)))(p))
                               for p in DEFAULT_NET_HEADERS])
    heads = heads.select(
        "page_id", "table_idx", F.col("h.row_idx").alias("head_row"), F.size(hc).alias("width"),
        first_idx(hc, lambda c: F.lower(c).contains("machine type")).alias("mcol"),
        default_idx.alias("dcol"), first_idx(hc, lambda c: c.contains("Tier_1")).alias("tcol"))
    heads = heads.where(F.col("mcol").isNotNull() & F.col("dcol").isNotNull())
    rows = el.join(heads, ["page_id", "table_idx"]).where(
        (F.col("row_idx") > F.col("head_row")) & (F.size("cells") >= F.col("width")))
    names = F.split(F.trim(F.get(F.col("cells"), F.col("mcol") - 1)), r"\s+")
    out = rows.select(
        "snapshot_date", "fetched_at", "page_id", "pos", F.explode(names).alias("machine_type"),
        _numbers(F.get(F.col("cells"), F.col("dcol") - 1)).alias("default_gbps"),
        F.when(F.col("tcol").isNotNull(), _numbers(F.get(F.col("cells"), F.col("tcol") - 1))).alias("tier1_gbps"))
    out = out.where(F.col("machine_type") != "")
    return last_per_key(out, ["snapshot_date", "machine_type"], ["fetched_at", "page_id", "pos"]).select(
        "snapshot_date", "machine_type", "default_gbps", "tier1_gbps")


def tier1_fees(doc_pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Hourly Tier_1 fee per (snapshot_date, series, gbps, min_vcpus) from the pricing section."""
    el = (elements if elements is not None else written_page_elements(doc_pages, "gcp")).where(
        F.col("anchor_id") == TIER1_SECTION)
    para_series = F.when(F.col("kind") == "p", F.nullif(
        F.regexp_extract(F.col("text"), r"^([A-Z0-9]+) machine types", 1), F.lit("")))
    w = Window.partitionBy("page_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    el = el.withColumn("series", F.last(para_series, ignorenulls=True).over(w))
    fee_text = F.get(F.col("cells"), 1)
    fee = F.regexp_extract(fee_text, r"^\s*\$\s*([0-9][0-9,]*(?:\.[0-9]+)?)\s*/\s*1 hour", 1)
    rows = el.where((F.col("kind") == "tr") & (F.size("cells") == 2) & (fee != "")).select(
        "snapshot_date", "fetched_at", "page_id", "pos", "series",
        F.replace(fee, F.lit(","), F.lit("")).cast("double").alias("fee_hour"),
        F.regexp_extract(F.get(F.col("cells"), 0), r"([0-9]+(?:\.[0-9]+)?)\s*Gbps", 1).cast("double").alias("gbps"),
        F.regexp_extract(F.get(F.col("cells"), 0), r"\(([^)]*)\)", 1).alias("paren"))
    threshold = F.regexp_extract(F.col("paren"), r"^\s*([0-9]+)\s*vCPUs?\s*$", 1)
    # "(N2, N2D)" and "(N2, N2D only)" name series
    names = F.regexp_extract_all("paren", F.lit(r"\b([A-Z][0-9]+[A-Z]?)\b"), 1)
    listed = F.when((F.col("paren") != "") & (threshold == ""), names)
    rows = rows.select(
        "snapshot_date", "fetched_at", "page_id", "pos", "gbps", "fee_hour",
        F.explode(F.coalesce(listed, F.array(F.col("series")))).alias("series"),
        F.when(threshold != "", threshold.cast("long")).otherwise(F.lit(0).cast("long")).alias("min_vcpus"))
    rows = rows.where(F.col("series").isNotNull() & (F.col("series") != "") & F.col("gbps").isNotNull()) \
        .withColumn("series", F.lower("series"))
    return last_per_key(rows, ["snapshot_date", "series", "gbps", "min_vcpus"], ["fetched_at", "page_id", "pos"]) \
        .select("snapshot_date", "series", "gbps", "min_vcpus", "fee_hour")


def instance_specs(types: DataFrame) -> DataFrame:
    """Per offered type: specs plus family, category, local SSD, CPU, year and accelerator fields."""
    m = machine_types(types)
    name = F.col("name")
    series = series_of(name)
    arch = (F.when(F.col("architecture") == "ARM64", F.lit("arm64"))
            .when(F.col("architecture") == "X86_64", F.lit("x86_64"))
            .when(series.isin(*ARM_SERIES), F.lit("arm64")).otherwise(F.lit("x86_64")))
    shared = F.coalesce(F.col("is_shared"), F.lit(False))
    ga = None
    for s, year, month in GA_DATE:
        value = F.lit(round(year + (month - 1) / 12, 2) if month else float(year))
        ga = F.when(series == s, value) if ga is None else ga.when(series == s, value)
    has_ssd = F.col("local_ssd_count") > 0
    ssd = local_ssd_columns(name, F.col("local_ssd_count"))
    gib = _lookup(F.col("accelerator_type"), ACCELERATOR_GIB)
    out = m.select(
        "region", "snapshot_date", name.alias("instance"), family_of(name).alias("family"),
        category_of(name).alias("category"), series.alias("series"), "vcpus", "ram_gib", arch.alias("arch"),
        F.coalesce(_lookup(name, SHARED_CORE_BASE), F.col("vcpus").cast("double")).alias("vcpus_base"),
        _lookup(series, CPU_PLATFORM).alias("processor_model"), ga.alias("release_year"), "is_current",
        F.when(has_ssd, ssd[0]).alias("storage_gb"), F.col("local_ssd_count").alias("storage_count"),
        F.when(has_ssd, F.lit(True)).alias("storage_is_ssd"), F.when(has_ssd, F.col("ssd_nvme")).alias("storage_is_nvme"),
        F.when(has_ssd, ssd[2]).alias("storage_read_iops"), F.when(has_ssd, ssd[3]).alias("storage_write_iops"),
        F.col("accelerator_count").alias("accelerators"), F.col("accelerator_type"),
        F.coalesce(_lookup(F.col("accelerator_type"), ACCELERATOR_MODEL), F.col("accelerator_type"))
        .alias("accelerator_model"),
        F.when(gib.isNotNull() & (F.col("accelerator_count") > 0), F.col("accelerator_count") * gib)
        .alias("accelerator_gib"),
        shared.alias("is_shared"))
    threads = F.when((F.col("arch") == "arm64") | F.col("series").isin(*NO_SMT_SERIES), F.lit(1)).otherwise(F.lit(2))
    cores = F.when(F.col("is_shared"), F.lit(None)).otherwise(
        F.greatest(F.lit(1).cast("long"), F.floor(F.col("vcpus") / threads).cast("long")))
    return out.withColumn("cores", cores.cast("long"))


def _price(rate: Callable[[str, Column], Column]) -> Column:
    """Core x vCPUs + RAM x GiB (+ local SSD per GiB-month / 730) (+ GPUs x rate); NULL if core, RAM or GPU has no rate."""
    series = F.upper(F.col("series"))
    series = F.coalesce(_lookup(series, SERIES_KEY_ALIAS), series)
    base = rate("core", series) * F.col("vcpus") + rate("ram", series) * F.col("ram_gib")
    ssd_rate = F.coalesce(rate("ssd", series), rate("ssd", F.lit("_default")))
    ssd = F.coalesce(F.col("storage_gb") * ssd_rate / HOURS_PER_MONTH, F.lit(0.0))
    named = F.lower(F.concat(F.translate("accelerator_type", "-", " "), F.lit(" gpu")))
    gpu_rate = F.coalesce(rate("gpu", named), rate("gpu", F.lower(_lookup(F.col("accelerator_type"), GPU_SKU))))
    return base + ssd + F.when(F.col("accelerators") > 0, F.col("accelerators") * gpu_rate).otherwise(0.0)


def purchase_options(specs: DataFrame, skus: DataFrame) -> DataFrame:
    """``specs`` once per way of paying that has a core and a RAM rate: ``usage_type``, ``price_hour`` and ``saving``.

    ``saving`` is what part of the on-demand price is saved, NULL without one or if that is 0.
    """
    key = F.when(F.col("kind") == "gpu", F.lower("key")).otherwise(F.col("key"))
    scope = ["region", "snapshot_date"]
    rates = last_per_key(_listed_rates(skus, USAGE_TYPES).withColumn("key", key), [*scope, "usage_type", "kind", "key"], ["pos"])
    # One row per region and snapshot: the rates of its series and GPUs, some hundreds at most.
    entries = F.collect_list(F.struct(F.concat_ws(":", "usage_type", "kind", "key"), "rate"))
    j = specs.join(rates.groupBy(*scope).agg(F.map_from_entries(entries).alias("_rates")), scope)
    j = j.withColumn("usage_type", F.explode(F.array(*map(F.lit, USAGE_TYPES))))

    def rate_of(usage: Column) -> Callable[[str, Column], Column]:
        return lambda kind, key: F.try_element_at(F.col("_rates"), F.concat(usage, F.lit(f":{kind}:"), key))

    series = F.upper(F.col("series"))
    series = F.coalesce(_lookup(series, SERIES_KEY_ALIAS), series)
    offered = [rate_of(F.col("usage_type"))(kind, series).isNotNull() for kind in ("core", "ram")]
    rows = j.where(offered[0] & offered[1]).withColumns({
        "price_hour": _price(rate_of(F.col("usage_type"))), "_on_demand": _price(rate_of(F.lit("OnDemand")))})
    saving = 1 - F.try_divide(F.col("price_hour"), F.nullif(F.col("_on_demand"), F.lit(0.0)))
    return rows.withColumn("saving", saving).drop("_rates", "_on_demand")


def instance_prices(specs: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the on-demand ``price_hour`` to each type; NULL where a needed rate is missing."""
    paid = purchase_options(specs, skus).where("usage_type = 'OnDemand'").select("region", "snapshot_date", "instance", "price_hour")
    return specs.join(paid, ["region", "snapshot_date", "instance"], "left")


def tier1_variants(priced: DataFrame, network: DataFrame, fees: DataFrame, fee_region: str | None = None) -> DataFrame:
    """'-tier1' rows for types whose Tier_1 bandwidth exceeds the default, priced with the matching fee.

    Where the fees hold for one region only, name it as ``fee_region``; types of other regions then get no
    such rows. Without it the fees hold for all regions.
    """
    rows = (priced if fee_region is None else priced.where(F.col("region") == fee_region)).join(network.withColumnRenamed("machine_type", "instance"), ["snapshot_date", "instance"], "left")
    cand = rows.where((F.col("tier1_gbps") > F.coalesce(F.col("default_gbps"), F.lit(0.0)))
                      & F.col("price_hour").isNotNull())
    cand = cand.withColumn("_gbps", F.round(F.col("tier1_gbps")).cast("double"))
    f = fees.select(F.col("snapshot_date").alias("_fd"), F.col("series").alias("_fs"), F.col("gbps").alias("_fg"),
                    "min_vcpus", "fee_hour")
    matched = cand.join(f, (F.col("snapshot_date") == F.col("_fd")) & (F.col("series") == F.col("_fs"))
                        & (F.col("_gbps") == F.col("_fg")) & (F.col("min_vcpus") <= F.col("vcpus")))
    key = ["region", "snapshot_date", "instance"]
    best = matched.groupBy(*key).agg(F.max_by("fee_hour", F.struct("min_vcpus", "fee_hour")).alias("fee"))
    out = cand.join(best, key)
    return out.select(
        *[c for c in cand.columns if c not in ("instance", "family", "price_hour", "default_gbps", "tier1_gbps",
                                               "_gbps")],
        F.concat(F.col("instance"), F.lit("-tier1")).alias("instance"),
        F.concat(F.col("family"), F.lit("-tier1")).alias("family"),
        (F.col("price_hour") + F.col("fee")).alias("price_hour"), F.col("tier1_gbps").alias("net_gbitps"),
        F.col("default_gbps"), F.col("tier1_gbps"))


def report_gaps(base: DataFrame, tier1: DataFrame, fee_region: str | None = None) -> DataFrame:
    """Write and return types without a price and Tier_1 types without a fee; log how many there are."""
    key = ["region", "snapshot_date", "instance"]
    faster = (F.col("tier1_gbps") > F.coalesce("default_gbps", F.lit(0.0))) & F.col("price_hour").isNotNull()
    if fee_region is not None:
        faster &= F.col("region") == fee_region
    with_fee = tier1.select("region", "snapshot_date", F.regexp_replace("instance", "-tier1$", "").alias("instance"))
    gaps = base.where(F.col("price_hour").isNull()).select(*key, F.lit("price").alias("missing")).union(
        base.where(faster).join(with_fee, key, "left_anti").select(*key, F.lit("Tier_1 fee").alias("missing")))
    rows, path, count = write_report(gaps, "gcp-gaps")
    if count:
        log.warning("gcp: %d types lack a price or a Tier_1 fee, all listed in %s", count, path)
    return rows


def gcp_catalog(types: DataFrame, skus: DataFrame, doc_pages: DataFrame, fee_region: str | None = None) -> DataFrame:
    """Catalog rows per (region, snapshot) including priced '-tier1' variants in ``fee_region``, by default in all.

    Types without a price, and types with a Tier_1 bandwidth but no fee for it, are listed in a report.
    """
    # Priced types, docs elements and the network table are each read several times
    # below; each is computed once and written under the checkpoint folder.
    priced = cut_lineage(instance_prices(instance_specs(types), skus), "gcp-priced-types")
    elements = written_page_elements(doc_pages, "gcp")
    network = cut_lineage(network_bandwidth(doc_pages, elements), "gcp-network")
    base = priced.join(network.withColumnRenamed("machine_type", "instance"), ["snapshot_date", "instance"], "left") \
        .withColumn("net_gbitps", F.col("default_gbps"))
    tier1 = tier1_variants(priced, network, tier1_fees(doc_pages, elements), fee_region)
    tier1 = cut_lineage(tier1, "gcp-tier1")
    report_gaps(base, tier1, fee_region)
    rows = base.unionByName(tier1).withColumn("net_peak_gbitps", F.col("net_gbitps"))
    return to_catalog(rows, "gcp")


# The machine-type rules in plain SQL over the machine type listing, for cross-checking the DataFrame plan.
MACHINE_TYPES_SQL = """
WITH m AS (
  SELECT *, regexp_replace(regexp_replace(zone_key, '^zones/', ''), '-[^-]*$', '') AS region
  FROM machine_types WHERE NOT contains(name, 'custom')),
offered AS (SELECT DISTINCT region, snapshot_date, name FROM m),
firsts AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY snapshot_date, name ORDER BY zone_key, pos) = 1)
SELECT o.region, o.snapshot_date, o.name, f.guest_cpus AS vcpus, f.memory_mb / 1024.0 AS ram_gib,
       f.is_shared_cpu AS is_shared, f.architecture,
       NOT coalesce(f.deprecated_state IN ('DEPRECATED', 'OBSOLETE', 'DELETED'), false) AS is_current,
       f.accelerators[1].guest_accelerator_type AS accelerator_type,
       coalesce(f.accelerators[1].guest_accelerator_count, 0) AS accelerator_count,
       coalesce(f.bundled_local_ssds.partition_count, 0) AS local_ssd_count,
       CASE WHEN f.bundled_local_ssds IS NOT NULL THEN f.bundled_local_ssds.default_interface = 'NVME' END AS ssd_nvme
FROM offered o JOIN firsts f ON o.snapshot_date = f.snapshot_date AND o.name = f.name
"""

LOCAL_SSD_SQL = f"""
WITH m AS ({MACHINE_TYPES_SQL}),
sized AS (
  SELECT region, snapshot_date, name, local_ssd_count AS n, split_part(name, '-', 1) AS series,
         CASE WHEN split_part(name, '-', 1) = 'z3' THEN CASE WHEN contains(name, 'metal') THEN 6000 ELSE 3000 END
              WHEN contains(name, 'metal') AND split_part(name, '-', 1) IN ('c4', 'c4d') THEN 3000 ELSE 375 END
           AS disk
  FROM m WHERE local_ssd_count > 0),
steps(k, r, w) AS (VALUES {", ".join(f"({k}, {r}, {w})" for k, r, w in IOPS_BY_DISKS)}),
stepped AS (
  SELECT s.*, (SELECT arg_max(r, k) FROM steps WHERE k <= s.n) AS step_r,
         (SELECT arg_max(w, k) FROM steps WHERE k <= s.n) AS step_w FROM sized s)
SELECT region, snapshot_date, name, n * disk AS storage_gb, n AS storage_count,
       CASE WHEN series = 'z3' THEN n * 750000
            WHEN series IN ({", ".join(f"'{x}'" for x in TITANIUM_SERIES)}) THEN (n * disk // 375) * 150000
            ELSE coalesce(step_r, 170000) END AS storage_read_iops,
       CASE WHEN series = 'z3' THEN n * 500000
            WHEN series IN ({", ".join(f"'{x}'" for x in TITANIUM_SERIES)}) THEN (n * disk // 375) * 75000
            ELSE coalesce(step_w, 90000) END AS storage_write_iops
FROM stepped
"""

FAMILY_CATEGORY_SQL = f"""
WITH names AS (SELECT DISTINCT name FROM machine_types),
toks AS (SELECT name, string_split(name, '-') AS t FROM names),
idx AS (
  SELECT name, t,
         coalesce(nullif(list_position(list_transform(t, lambda x: regexp_full_match(x, '[0-9]+')), true), 0),
                  nullif(list_position(list_transform(t, lambda x: regexp_full_match(x, '[0-9]+[a-z]')), true), 0),
                  nullif(list_position(list_transform(t, lambda x: x IN ({", ".join(f"'{s}'" for s in SHARED_CORE_SIZES)})),
                                       true), 0)) AS k
  FROM toks)
SELECT name, split_part(name, '-', 1) AS series,
       CASE WHEN k IS NULL THEN name
            ELSE array_to_string(list_filter(t, lambda x, i: i <> k), '-') END AS family,
       CASE WHEN {" OR ".join([f"contains(lower(name), '{x}')" for x in MEMORY_CONTAINS]
                              + [f"starts_with(lower(name), '{p}')" for p in MEMORY_PREFIXES])} THEN 'Memory optimized'
            WHEN {" OR ".join([f"starts_with(lower(name), '{p}')" for p in COMPUTE_PREFIXES]
                              + ["contains(lower(name), 'highcpu')"])} THEN 'Compute optimized'
            WHEN {" OR ".join(f"starts_with(lower(name), '{p}')" for p in ACCELERATOR_PREFIXES)}
              THEN 'Accelerator optimized'
            WHEN {" OR ".join(f"starts_with(lower(name), '{p}')" for p in STORAGE_PREFIXES)} THEN 'Storage optimized'
            ELSE 'General purpose' END AS category
FROM idx
"""


def _group_key_sql(group: str) -> str:
    g = f"lower(trim({group}))"
    legacy = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LEGACY_GROUPS)
    return f"coalesce(CASE {g} {legacy} END, nullif(upper(split_part({g}, ' ', 1)), ''))"


UNIT_RATES_SQL = f"""
WITH kept AS (
  SELECT *, lower(description) AS low, trim(regexp_replace(description, '(?i)\\s+running in .*$', '')) AS base,
         pricing_info[-1].tiered_rates[1] AS tier
  FROM billing_skus
  WHERE category.usage_type = 'OnDemand'
    AND NOT ({" OR ".join(f"contains(lower(description), '{x}')" for x in PRICE_SKIP)})),
classified AS (
  SELECT *, CASE WHEN tier.currency_code = 'USD'
                 THEN coalesce(tier.units, 0) + coalesce(tier.nanos, 0) / 1e9 END AS rate,
         regexp_extract(base, '(?i)^(.*?)\\s*(instance\\s+)?(core|ram)$', 3) AS res,
         regexp_extract(base, '(?i)^(.*?)\\s*(instance\\s+)?(core|ram)$', 1) AS res_group,
         regexp_matches(base, '(?i)local ssd$') AS is_ssd,
         regexp_extract(base, '(?i)^(.*?)\\s*(instance\\s+)?local ssd$', 1) AS ssd_group
  FROM kept),
keyed AS (
  SELECT unnest(service_regions) AS region, snapshot_date, pos, rate,
         CASE WHEN low = 'ssd backed local storage' THEN 'ssd' WHEN category.resource_group = 'GPU' THEN 'gpu'
              WHEN category.resource_family = 'Compute' AND is_ssd THEN 'ssd'
              WHEN category.resource_family = 'Compute' AND res <> '' THEN lower(res) END AS kind,
         CASE WHEN low = 'ssd backed local storage' THEN '_default' WHEN category.resource_group = 'GPU' THEN base
              WHEN category.resource_family = 'Compute' AND is_ssd THEN {_group_key_sql('ssd_group')}
              WHEN category.resource_family = 'Compute' AND res <> '' THEN {_group_key_sql('res_group')} END AS key
  FROM classified)
SELECT region, snapshot_date, kind, key, rate FROM keyed
WHERE kind IS NOT NULL AND key IS NOT NULL AND rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region, snapshot_date, kind, key ORDER BY pos DESC) = 1
"""
