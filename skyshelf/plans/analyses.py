"""Price/performance analyses over the catalog and its views.

Every analysis is keyed by scope (cloud, region, snapshot_date) unless it says
otherwise, so many regions and snapshots are answered in one pass. Grouped
results use partial aggregates; windows only run over already-aggregated or
per-family rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..operators.ranking import family_representatives as pick_representatives
from ..operators.ranking import pick_min, top_n_per_group
from ..schema import CATALOG_COLUMNS, SCOPE
from . import views

HOURS_PER_MONTH = 730


def cloud_overview(catalog: DataFrame) -> DataFrame:
    """Per scope over priced rows: counts, cheapest price and the largest vCPU, memory and bandwidth."""
    priced = catalog.where(F.col("price_hour") > 0)
    out = priced.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("instance_types"),
        F.count_if(F.col("accelerators") > 0).alias("with_accelerators"),
        F.count_if(F.col("arch") == "arm64").alias("arm_types"),
        round_half_up(F.min("price_hour"), 3).alias("cheapest_usd_hour"),
        F.max("vcpus").alias("max_vcpus"),
        round_half_up(F.max("ram_gib"), 0).alias("max_ram_gib"),
        F.max("net_gbitps").alias("max_net_gbitps"),
    )
    return out.orderBy(F.col("instance_types").desc(), *SCOPE)


def _shape_matches(catalog: DataFrame, vcpus: int, ram_gib: float, arch: str) -> DataFrame:
    return views.comparable_instances(catalog).where(
        (F.col("vcpus") == vcpus) & (F.col("ram_gib") == ram_gib) & (F.col("arch") == arch))


def cheapest_match(catalog: DataFrame, vcpus: int = 16, ram_gib: float = 64, arch: str = "x86_64") -> DataFrame:
    """Cheapest comparable instance of an exact shape per scope, with its monthly price."""
    best = pick_min(_shape_matches(catalog, vcpus, ram_gib, arch), SCOPE, ["price_hour", "instance"],
                    ["instance", "arch", "processor_model", "price_hour"])
    return (best.withColumn("usd_month", round_half_up(F.col("price_hour") * HOURS_PER_MONTH, 0))
            .select(*SCOPE, "instance", "arch", "processor_model", "price_hour", "usd_month")
            .orderBy("price_hour", *SCOPE))


def cheapest_region_for_shape(catalog: DataFrame, vcpus: int = 16, ram_gib: float = 64,
                              arch: str = "x86_64") -> DataFrame:
    """Per cloud and snapshot, across regions, the cheapest row of an exact shape and how many matched."""
    m = _shape_matches(catalog, vcpus, ram_gib, arch)
    best = m.groupBy("cloud", "snapshot_date").agg(
        F.min(F.struct("price_hour", "region", "instance")).alias("b"), F.count(F.lit(1)).alias("matches"))
    return best.select(
        "cloud", "snapshot_date", F.col("b.region").alias("region"), F.col("b.instance").alias("instance"),
        F.col("b.price_hour").alias("price_hour"),
        round_half_up(F.col("b.price_hour") * HOURS_PER_MONTH, 0).alias("usd_month"), "matches")


def newest_families(catalog: DataFrame, cloud: str = "aws", n: int = 15) -> DataFrame:
    """The n most recently released family representatives of one cloud per region and snapshot."""
    reps = views.family_representatives(catalog.where(F.col("cloud") == cloud))
    top = top_n_per_group(reps, ["region", "snapshot_date"],
                          [F.col("release_year").desc_nulls_last(), F.col("instance").asc_nulls_last()], n)
    return top.select("region", "snapshot_date", F.col("rank").cast("int"), "family", "instance", "category",
                      "processor_model", "arch", "vcpus", "ram_gib",
                      round_half_up("price_hour", 3).alias("usd_hour"), "release_year")


def type_growth(catalog: DataFrame) -> DataFrame:
    """Instance types introduced per release year and their running total, per scope."""
    years = catalog.where(F.col("release_year").isNotNull()).withColumn(
        "year", F.floor("release_year").cast("int"))
    added = years.groupBy(*SCOPE, "year").agg(F.count(F.lit(1)).alias("added"))
    w = Window.partitionBy(*SCOPE).orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("introduced_types", F.sum("added").over(w).cast("long"))


def network_value_trend(catalog: DataFrame) -> DataFrame:
    """Best network terabytes per dollar per release year of the representatives, as a running max."""
    reps = views.family_representatives(catalog).where(
        F.col("net_gbitps").isNotNull() & F.col("release_year").isNotNull() & (F.col("price_hour") > 0))
    tb = reps.select(*SCOPE, F.floor("release_year").cast("int").alias("year"),
                     (F.lit(3600.0) * F.col("net_gbitps") / 8 / 1000 / F.col("price_hour")).alias("tb"))
    per_year = tb.groupBy(*SCOPE, "year").agg(F.max("tb").alias("tb_per_usd"))
    w = Window.partitionBy(*SCOPE).orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.withColumn("best_tb_per_usd", F.max("tb_per_usd").over(w))


def gpu_price_comparison(catalog: DataFrame, min_clouds: int = 3) -> DataFrame:
    """Cheapest price per accelerator hour per model and cloud, for models sold by enough clouds."""
    accel = views.accelerated_instances(catalog).where((F.col("accelerators") > 0) & (F.col("price_hour") > 0))
    per_cloud = accel.groupBy(
        "snapshot_date", "cloud", F.replace(F.col("accelerator_model"), F.lit("Tesla "), F.lit("")).alias("model")
    ).agg(F.min(F.col("price_hour") / F.col("accelerators")).alias("usd_per_gpu_hour"))
    clouds = Window.partitionBy("snapshot_date", "model")
    return (per_cloud.withColumn("_clouds", F.count(F.lit(1)).over(clouds))
            .where(F.col("_clouds") >= min_clouds).drop("_clouds")
            .select("snapshot_date", "cloud", "model", "usd_per_gpu_hour")
            .orderBy("model", "usd_per_gpu_hour", "snapshot_date", "cloud"))


def shape_price_comparison(catalog: DataFrame, min_clouds: int = 3) -> DataFrame:
    """Per exact shape sold by enough clouds on a snapshot date: each cloud's cheapest instance.

    Shape is (vcpus, ram_gib, arch) of the comparable slice. Per (snapshot_date,
    shape, cloud) over all regions, the cheapest priced instance (ties: region,
    then instance); shapes offered by fewer than ``min_clouds`` clouds are
    dropped; relative_price is the cloud's price over the cheapest cloud's.
    The per-cloud pick is a partial aggregate; the window only sees one row
    per cloud of a shape.
    """
    rows = views.comparable_instances(catalog).where(F.col("price_hour") > 0)
    shape = ["snapshot_date", "vcpus", "ram_gib", "arch"]
    best = rows.groupBy(*shape, "cloud").agg(F.min(F.struct("price_hour", "region", "instance")).alias("b"))
    per_shape = Window.partitionBy(*shape)
    out = (best.withColumn("_clouds", F.count(F.lit(1)).over(per_shape))
           .withColumn("_cheapest", F.min("b.price_hour").over(per_shape))
           .where(F.col("_clouds") >= min_clouds))
    return out.select(*shape, "cloud", F.col("b.region").alias("region"), F.col("b.instance").alias("instance"),
                      F.col("b.price_hour").alias("price_hour"),
                      (F.col("b.price_hour") / F.col("_cheapest")).alias("relative_price"))


def ssd_gbitps(read_iops: str = "storage_read_iops", block: int = 4096):
    return F.lit(float(block) * 8) * F.col(read_iops) / F.lit(1e9)


def kv_node_value(catalog: DataFrame, block: int = 4096) -> DataFrame:
    """Storage and effective NVMe-or-network bandwidth per dollar of representatives with local NVMe."""
    reps = views.family_representatives(catalog).where(
        F.col("storage_is_nvme") & (F.col("storage_read_iops") > 0) & (F.col("net_gbitps") > 0)
        & (F.col("price_hour") > 0))
    return reps.select(
        *SCOPE, "family", "instance",
        round_half_up(F.col("storage_gb") / F.col("price_hour"), 0).alias("gb_hours_per_usd"),
        round_half_up(F.least(F.col("net_gbitps"), ssd_gbitps(block=block)) / F.col("price_hour"), 2)
        .alias("eff_gbit_per_usd"))


def kv_node_pareto_front(catalog: DataFrame, block: int = 4096) -> DataFrame:
    """kv_node_value rows that no other row of the same snapshot date beats on both measures."""
    from ..operators.pareto import pareto_front

    return pareto_front(kv_node_value(catalog, block), ["snapshot_date"], "gb_hours_per_usd", "eff_gbit_per_usd")


def _vendor(graviton_label: str = "AWS Graviton"):
    model = F.col("processor_model")
    return (F.when(model.isNull(), F.lit("Unknown"))
            .when(model.contains("AMD"), F.lit("AMD"))
            .when(F.col("arch") == "arm64", F.lit(graviton_label))
            .otherwise(F.lit("Intel")))


VENDORS = ["Unknown", "AMD", "AWS Graviton", "Intel"]


def vendor_mix(catalog: DataFrame) -> DataFrame:
    """For every distinct release year of a scope, the types per CPU vendor released up to that year.

    Counts are pivoted over the four fixed vendor labels, so one row per
    (scope, year) carries every vendor; a running sum over the years of the
    scope then also covers years in which a vendor launched nothing.
    """
    tagged = catalog.where(F.col("release_year").isNotNull()).select(
        *SCOPE, F.col("release_year").alias("year"), _vendor().alias("vendor"))
    counts = tagged.groupBy(*SCOPE, "year").pivot("vendor", VENDORS).count().na.fill(0, VENDORS)
    w = Window.partitionBy(*SCOPE).orderBy("year").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select(*SCOPE, "year", *[F.sum(F.col(f"`{v}`")).over(w).alias(v) for v in VENDORS])
    stacked = running.select(*SCOPE, "year", F.explode(F.array(*[
        F.struct(F.lit(v).alias("vendor"), F.col(f"`{v}`").cast("long").alias("types")) for v in VENDORS]))
        .alias("m"))
    return stacked.where(F.col("m.types") > 0).select(*SCOPE, "year", "m.vendor", "m.types")


DEFAULT_CORE_FAMILIES = ["c4", "c5", "c6g", "c6a", "c7g", "c7i", "c8g", "c8gn", "i8g", "m7a"]
DEFAULT_CORE_EXTRAS = ["a1.4xlarge", "c7a.48xlarge"]


def core_count_trend(catalog: DataFrame, families: Sequence[str] = tuple(DEFAULT_CORE_FAMILIES),
                     extras: Sequence[str] = tuple(DEFAULT_CORE_EXTRAS), cloud: str = "aws") -> DataFrame:
    """Per release year, arch and family: most cores, highest price and the instance with most cores."""
    rows = catalog.where(F.col("cloud") == cloud)
    reps = views.representative_rows(rows).where(F.col("family").isin(*families)).select(*SCOPE, *CATALOG_COLUMNS)
    extra = rows.where(F.col("instance").isin(*extras)).select(*SCOPE, *CATALOG_COLUMNS)
    chosen = reps.unionByName(extra).distinct()
    top = F.min(F.when(F.col("cores").isNotNull(), F.struct((-F.col("cores")).alias("c"), F.col("instance"))))
    out = chosen.groupBy("region", "snapshot_date", F.col("release_year").alias("year"), "arch", "family").agg(
        F.max("cores").alias("max_cores"), F.max("price_hour").alias("max_price"), top.alias("_top"))
    return out.select("region", "snapshot_date", "year", "arch", "family", "max_cores", "max_price",
                      F.col("_top.instance").alias("top_instance"))


def _normalized_pairs(catalog: DataFrame, scores: DataFrame, benchmark: str, baseline: str,
                      drop_families: Sequence[str], cloud: str) -> DataFrame:
    rows = catalog.where((F.col("cloud") == cloud) & ~F.col("family").isin(*drop_families)).select(
        "region", "snapshot_date", "instance", "family", "processor_model", "arch", "price_hour")
    bench = scores.where(F.col("benchmark") == benchmark).select("instance", "value")
    paired = rows.join(bench, "instance")
    base = (catalog.where((F.col("cloud") == cloud) & (F.col("instance") == baseline))
            .select("region", "snapshot_date", "instance", "price_hour")
            .join(bench, "instance")
            .select("region", "snapshot_date", F.col("value").alias("base_value"),
                    F.col("price_hour").alias("base_price"))
            .distinct()
            .where(F.col("base_price") != 0))
    vendor = (F.when(F.col("processor_model").contains("AMD"), F.lit("AMD"))
              .when(F.col("arch") == "arm64", F.lit("Graviton")).otherwise(F.lit("Intel")))
    return (paired.join(base, ["region", "snapshot_date"])
            .where(F.col("price_hour").isNotNull() & (F.col("price_hour") != 0))
            .withColumn("vendor", vendor))


def normalized_benchmark_value(catalog: DataFrame, scores: DataFrame, benchmark: str = "specint_full_peak",
                               baseline: str = "c4.2xlarge", drop_families: Sequence[str] = ("m5a", "c3"),
                               cloud: str = "aws") -> DataFrame:
    """Higher-is-better score per dollar, relative to the baseline instance of the same scope.

    ``normalized`` is NULL where the baseline scored 0.
    """
    p = _normalized_pairs(catalog, scores, benchmark, baseline, drop_families, cloud)
    per_usd = F.col("value") / F.col("price_hour")
    base_per_usd = F.try_divide("base_value", "base_price")
    return (p.select("region", "snapshot_date", "instance", "family", "vendor", "value", "price_hour",
                     per_usd.alias("value_per_usd"), F.try_divide(per_usd, base_per_usd).alias("normalized"))
            .orderBy(F.col("value_per_usd").desc()))


def normalized_query_time_value(catalog: DataFrame, scores: DataFrame,
                                benchmark: str = "tpch_sf10_geomean_time", baseline: str = "c4.2xlarge",
                                drop_families: Sequence[str] = ("m5a", "c3"), cloud: str = "aws") -> DataFrame:
    """Lower-is-better time benchmark: (baseline time x price) / (time x price), per scope.

    ``normalized`` is NULL where the time is 0.
    """
    p = _normalized_pairs(catalog, scores, benchmark, baseline, drop_families, cloud)
    return (p.select("region", "snapshot_date", "instance", "family", "vendor", "value", "price_hour",
                     (F.col("value") / F.col("price_hour")).alias("time_per_usd"),
                     F.try_divide(F.col("base_value") * F.col("base_price"), F.col("value") * F.col("price_hour"))
                     .alias("normalized"))
            .orderBy(F.col("time_per_usd").desc()))


def memory_capacity_value(catalog: DataFrame, cloud: str = "aws") -> DataFrame:
    """Memory GiB per dollar-hour of each family representative."""
    reps = views.family_representatives(catalog.where(F.col("cloud") == cloud)).where(F.col("price_hour") > 0)
    return reps.select(*SCOPE, "family", "instance", "category", "release_year",
                       (F.col("ram_gib") / F.col("price_hour")).alias("gib_per_usd"))


# Measured memory bandwidth in GB/s per processor model.
MEMORY_BANDWIDTH = [
    ("Intel Xeon E5-2666 v3 (Haswell)", 93.0),
    ("Intel Xeon Platinum 8124M", 99.0),
    ("Intel Xeon 8375C (Ice Lake)", 158.0),
    ("Intel Xeon Scalable (Sapphire Rapids)", 201.0),
    ("Intel Xeon Scalable (Granite Rapids)", 492.0),
    ("AMD EPYC 7R32", 113.0),
    ("AMD EPYC 7R13 Processor", 175.0),
    ("AMD EPYC 9R14 Processor", 461.0),
    ("AWS Graviton2 Processor", 156.0),
    ("AWS Graviton3 Processor", 262.0),
    ("AWS Graviton4 Processor", 455.0),
]
MEMORY_BANDWIDTH_FAMILIES = ["c4", "c5", "c6i", "c7i", "c8i", "c5a", "c6a", "c7a", "c6g", "c7g", "c8g"]


def memory_bandwidth_value(catalog: DataFrame, bandwidth: DataFrame | None = None,
                           families: Sequence[str] = tuple(MEMORY_BANDWIDTH_FAMILIES),
                           cloud: str = "aws") -> DataFrame:
    """Measured memory bandwidth per dollar for representatives of chosen families."""
    spark = catalog.sparkSession
    if bandwidth is None:
        bandwidth = spark.createDataFrame(MEMORY_BANDWIDTH, "processor_model string, memorybw double")
    reps = views.family_representatives(catalog.where(F.col("cloud") == cloud)).where(
        F.col("family").isin(*families) & (F.col("price_hour") > 0))
    # Lookup joins carry no broadcast hint: AQE broadcasts the lookup when its runtime size is small.
    joined = reps.join(bandwidth, "processor_model")
    return joined.select("region", "snapshot_date", "family", "instance", "release_year", "processor_model",
                         "memorybw",
                         round_half_up(F.lit(3600.0) * F.col("memorybw") / 1024 / F.col("price_hour"), 0)
                         .alias("tb_per_usd"))


NETWORK_FAMILIES = ["c4", "c5", "c6g", "c6a", "c7g", "c7i", "c8g"]


def network_value(catalog: DataFrame, families: Sequence[str] = tuple(NETWORK_FAMILIES),
                  cloud: str = "aws") -> DataFrame:
    """Network terabytes per dollar of chosen compute families, flagging network-optimized ones."""
    reps = views.family_representatives(catalog.where(F.col("cloud") == cloud)).where(
        (F.col("family").isin(*families) | F.col("family").like("c%n"))
        & F.col("net_gbitps").isNotNull() & (F.col("price_hour") > 0))
    return reps.select("region", "snapshot_date", "family", "instance", "release_year",
                       F.col("family").like("%n").alias("network_optimized"),
                       (F.lit(3600.0) * F.col("net_gbitps") / 1000 / 8 / F.col("price_hour")).alias("tb_per_usd"))


def ssd_capacity_value(catalog: DataFrame, cloud: str = "aws") -> DataFrame:
    """Local NVMe SSD terabytes per dollar-hour of the family representatives."""
    reps = views.family_representatives(catalog.where(F.col("cloud") == cloud)).where(
        F.col("storage_is_ssd") & F.col("storage_is_nvme") & (F.col("storage_gb") > 0) & (F.col("price_hour") > 0))
    return reps.select(*SCOPE, "family", "instance", "release_year",
                       (F.col("storage_gb") / 1000 / F.col("price_hour")).alias("tb_per_usd"))


# On-premises NVMe drives for comparison: (drive, launch year, read IOPS).
ONPREM_DRIVES = [
    ("Samsung PM983 (PCIe 3)", 2018.0, 540000.0),
    ("Samsung PM1733 (PCIe 4)", 2020.0, 1500000.0),
    ("Kioxia CM7-R (PCIe 5)", 2023.0, 2700000.0),
]


def ssd_iops_per_device(catalog: DataFrame, drives: DataFrame | None = None, cloud: str = "aws") -> DataFrame:
    """Read IOPS per local SSD of the representatives, next to on-premises drives."""
    spark = catalog.sparkSession
    if drives is None:
        drives = spark.createDataFrame(ONPREM_DRIVES, "name string, year double, iops double")
    reps = views.family_representatives(catalog.where(F.col("cloud") == cloud)).where(
        F.col("storage_is_ssd") & (F.col("storage_read_iops") > 0) & (F.col("storage_count") > 0))
    cloud_rows = reps.select("region", "snapshot_date", F.col("instance").alias("name"),
                             F.col("release_year").alias("year"),
                             round_half_up(F.col("storage_read_iops") / F.col("storage_count"), 2).alias("iops"),
                             F.lit("cloud").alias("source"))
    drive_rows = drives.select(F.lit(None).cast("string").alias("region"),
                               F.lit(None).cast("date").alias("snapshot_date"), "name",
                               F.col("year").cast("double"), F.col("iops").cast("double"),
                               F.lit("On-Premises").alias("source"))
    return cloud_rows.unionByName(drive_rows).distinct()


# Substitute hourly prices for instances the catalog lists without one.
ALT_PRICES = [("p5.48xlarge", 55.04), ("p6-b200.48xlarge", 113.933), ("trn2.48xlarge", 35.0),
              ("p5e.48xlarge", 34.608)]
# FP32 throughput in TFLOPS per accelerator model.
FP32_TFLOPS = [
    ("Inferentia", 0.0), ("Inferentia2", 47.5), ("Trainium", 47.5), ("Trainium2", 181.0),
    ("AMD Radeon Pro V520", 7.4), ("NVIDIA L40S", 91.6), ("NVIDIA L4", 30.3), ("NVIDIA T4", 8.1),
    ("NVIDIA T4g", 8.1), ("NVIDIA A10G", 31.2), ("NVIDIA H100", 67.0), ("NVIDIA H200", 67.0),
    ("NVIDIA V100", 15.7), ("NVIDIA B200", 75.0),
]
DEFAULT_MISSING_PRICE = 35.0


def accelerator_value(catalog: DataFrame, alt_prices: DataFrame | None = None, fp32: DataFrame | None = None,
                      cloud: str = "aws", missing_price: float = DEFAULT_MISSING_PRICE) -> DataFrame:
    """FP32 throughput per dollar for one representative per accelerated family."""
    spark = catalog.sparkSession
    if alt_prices is None:
        alt_prices = spark.createDataFrame(ALT_PRICES, "instance string, alt_price double")
    if fp32 is None:
        fp32 = spark.createDataFrame(FP32_TFLOPS, "accelerator_model string, fp32 double")
    rows = catalog.where(F.col("cloud") == cloud).join(alt_prices, "instance", "left")
    known = F.nullif(F.col("price_hour"), F.lit(0.0))
    rows = rows.withColumn("rank_price", F.coalesce(known, F.col("alt_price"), F.lit(missing_price)))
    reps = pick_representatives(rows, SCOPE + ["family"], "rank_price")
    paired = reps.join(fp32, "accelerator_model").where((F.col("accelerators") > 0) & (F.col("fp32") > 0))
    eff_price = F.coalesce(known, F.col("alt_price"))
    return paired.select(
        "region", "snapshot_date", "family", "instance", "accelerator_model", "accelerators",
        F.when(F.col("category").contains("GPU"), F.lit("GPU")).otherwise(F.lit("ASIC")).alias("type"),
        "release_year",
        F.try_divide(F.col("accelerators") * F.col("fp32") * 3600, eff_price * 1000).alias("tflops_hours_per_usd"))


def ssd_effective_bandwidth(catalog: DataFrame, cloud: str = "aws", block: int = 4096) -> DataFrame:
    """Storage per dollar, SSD bandwidth and effective network-or-SSD bandwidth per dollar."""
    reps = views.family_representatives(catalog.where(F.col("cloud") == cloud)).where(
        F.col("storage_is_ssd") & F.col("storage_is_nvme") & (F.col("storage_gb") > 0)
        & (F.col("storage_read_iops") > 0) & (F.col("price_hour") > 0))
    ssd = ssd_gbitps(block=block)
    return reps.select("region", "snapshot_date", "family", "instance", "release_year", ssd.alias("ssd_gbitps"),
                       round_half_up(F.col("storage_gb") / F.col("price_hour"), 2).alias("gb_per_usd"),
                       round_half_up(F.least(F.col("net_gbitps"), ssd) / F.col("price_hour"), 2)
                       .alias("eff_gbit_per_usd"))


def regional_price_spread(catalog: DataFrame) -> DataFrame:
    """How the price of each instance varies across the regions of its cloud on one snapshot date."""
    priced = catalog.where(F.col("price_hour") > 0).select(
        "cloud", "snapshot_date", "instance", "region", "price_hour").distinct()
    out = priced.groupBy("cloud", "snapshot_date", "instance").agg(
        F.count_distinct("region").alias("regions"), F.min("price_hour").alias("min_price"),
        F.max("price_hour").alias("max_price"), F.min(F.struct("price_hour", "region")).alias("_c"))
    return out.where(F.col("regions") >= 2).select(
        "cloud", "snapshot_date", "instance", "regions", "min_price", "max_price",
        F.col("_c.region").alias("cheapest_region"), (F.col("max_price") / F.col("min_price")).alias("spread"))


# Plain-SQL statements of some analyses over the stored catalog table, for cross-checking the DataFrame plans.
CLOUD_OVERVIEW_SQL = """
SELECT cloud, region, snapshot_date, count(*) AS instance_types,
       count(*) FILTER (WHERE accelerators > 0) AS with_accelerators,
       count(*) FILTER (WHERE arch = 'arm64') AS arm_types,
       round(min(price_hour), 3) AS cheapest_usd_hour, max(vcpus) AS max_vcpus,
       round(max(ram_gib), 0) AS max_ram_gib, max(net_gbitps) AS max_net_gbitps
FROM instance_catalog WHERE price_hour > 0
GROUP BY cloud, region, snapshot_date
ORDER BY instance_types DESC
"""

CHEAPEST_MATCH_SQL = f"""
SELECT cloud, region, snapshot_date, instance, arch, processor_model, price_hour,
       round(price_hour * 730, 0) AS usd_month
FROM ({views.COMPARABLE_INSTANCES_SQL}) c
WHERE vcpus = 16 AND ram_gib = 64 AND arch = 'x86_64'
QUALIFY row_number() OVER (PARTITION BY cloud, region, snapshot_date ORDER BY price_hour, instance) = 1
ORDER BY price_hour
"""

TYPE_GROWTH_SQL = """
SELECT cloud, region, snapshot_date, CAST(floor(release_year) AS INTEGER) AS year, count(*) AS added,
       CAST(sum(count(*)) OVER (PARTITION BY cloud, region, snapshot_date ORDER BY floor(release_year))
            AS BIGINT) AS introduced_types
FROM instance_catalog WHERE release_year IS NOT NULL
GROUP BY cloud, region, snapshot_date, floor(release_year)
"""

REGIONAL_PRICE_SPREAD_SQL = """
WITH priced AS (SELECT DISTINCT cloud, snapshot_date, instance, region, price_hour
                FROM instance_catalog WHERE price_hour > 0)
SELECT cloud, snapshot_date, instance, count(DISTINCT region) AS regions, min(price_hour) AS min_price,
       max(price_hour) AS max_price, arg_min(region, (price_hour, region)) AS cheapest_region,
       max(price_hour) / min(price_hour) AS spread
FROM priced GROUP BY cloud, snapshot_date, instance HAVING count(DISTINCT region) >= 2
"""

VENDOR_MIX_SQL = """
WITH t AS (SELECT cloud, region, snapshot_date, release_year AS year,
                  CASE WHEN processor_model IS NULL THEN 'Unknown' WHEN processor_model LIKE '%AMD%' THEN 'AMD'
                       WHEN arch = 'arm64' THEN 'AWS Graviton' ELSE 'Intel' END AS vendor
           FROM instance_catalog WHERE release_year IS NOT NULL),
     y AS (SELECT DISTINCT cloud, region, snapshot_date, year FROM t)
SELECT y.cloud, y.region, y.snapshot_date, y.year, t.vendor, count(*) AS types
FROM y JOIN t ON y.cloud = t.cloud AND y.region = t.region AND y.snapshot_date = t.snapshot_date AND t.year <= y.year
GROUP BY y.cloud, y.region, y.snapshot_date, y.year, t.vendor
"""

NEWEST_FAMILIES_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL}
SELECT region, snapshot_date,
       CAST(row_number() OVER (PARTITION BY region, snapshot_date
                               ORDER BY release_year DESC NULLS LAST, instance) AS INTEGER) AS rank,
       family, instance, category, processor_model, arch, vcpus, ram_gib, round(price_hour, 3) AS usd_hour,
       release_year
FROM representatives WHERE cloud = 'aws'
QUALIFY rank <= 15
"""

NETWORK_VALUE_TREND_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL},
per_year AS (
  SELECT cloud, region, snapshot_date, CAST(floor(release_year) AS INTEGER) AS year,
         max(3600 * net_gbitps / 8 / 1000 / price_hour) AS tb_per_usd
  FROM representatives WHERE net_gbitps IS NOT NULL AND release_year IS NOT NULL AND price_hour > 0
  GROUP BY cloud, region, snapshot_date, CAST(floor(release_year) AS INTEGER))
SELECT cloud, region, snapshot_date, year, tb_per_usd,
       max(tb_per_usd) OVER (PARTITION BY cloud, region, snapshot_date ORDER BY year) AS best_tb_per_usd
FROM per_year
"""

GPU_PRICE_COMPARISON_SQL = f"""
WITH accel AS ({views.ACCELERATED_INSTANCES_SQL}),
per_cloud AS (
  SELECT snapshot_date, cloud, replace(accelerator_model, 'Tesla ', '') AS model,
         min(price_hour / accelerators) AS usd_per_gpu_hour
  FROM accel WHERE accelerators > 0 AND price_hour > 0
  GROUP BY snapshot_date, cloud, replace(accelerator_model, 'Tesla ', ''))
SELECT snapshot_date, cloud, model, usd_per_gpu_hour FROM per_cloud
QUALIFY count(*) OVER (PARTITION BY snapshot_date, model) >= 3
"""

KV_NODE_VALUE_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL}
SELECT cloud, region, snapshot_date, family, instance, round(storage_gb / price_hour, 0) AS gb_hours_per_usd,
       round(least(net_gbitps, 4096 * 8 * storage_read_iops / 1e9) / price_hour, 2) AS eff_gbit_per_usd
FROM representatives
WHERE storage_is_nvme AND storage_read_iops > 0 AND net_gbitps > 0 AND price_hour > 0
"""

MEMORY_CAPACITY_VALUE_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL}
SELECT cloud, region, snapshot_date, family, instance, category, release_year, ram_gib / price_hour AS gib_per_usd
FROM representatives WHERE cloud = 'aws' AND price_hour > 0
"""

SSD_CAPACITY_VALUE_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL}
SELECT cloud, region, snapshot_date, family, instance, release_year, storage_gb / 1000 / price_hour AS tb_per_usd
FROM representatives
WHERE cloud = 'aws' AND storage_is_ssd AND storage_is_nvme AND storage_gb > 0 AND price_hour > 0
"""

SSD_EFFECTIVE_BANDWIDTH_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL}
SELECT region, snapshot_date, family, instance, release_year, 4096 * 8 * storage_read_iops / 1e9 AS ssd_gbitps,
       round(storage_gb / price_hour, 2) AS gb_per_usd,
       round(least(net_gbitps, 4096 * 8 * storage_read_iops / 1e9) / price_hour, 2) AS eff_gbit_per_usd
FROM representatives
WHERE cloud = 'aws' AND storage_is_ssd AND storage_is_nvme AND storage_gb > 0 AND storage_read_iops > 0
  AND price_hour > 0
"""

NETWORK_VALUE_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL}
SELECT region, snapshot_date, family, instance, release_year, family LIKE '%n' AS network_optimized,
       3600 * net_gbitps / 1000 / 8 / price_hour AS tb_per_usd
FROM representatives
WHERE cloud = 'aws' AND (family IN ('c4', 'c5', 'c6g', 'c6a', 'c7g', 'c7i', 'c8g') OR family LIKE 'c%n')
  AND net_gbitps IS NOT NULL AND price_hour > 0
"""

CHEAPEST_REGION_FOR_SHAPE_SQL = f"""
WITH c AS ({views.COMPARABLE_INSTANCES_SQL})
SELECT cloud, snapshot_date, arg_min(region, (price_hour, region, instance)) AS region,
       arg_min(instance, (price_hour, region, instance)) AS instance, min(price_hour) AS price_hour,
       round(min(price_hour) * 730, 0) AS usd_month, count(*) AS matches
FROM c WHERE vcpus = 16 AND ram_gib = 64 AND arch = 'x86_64'
GROUP BY cloud, snapshot_date
"""

KV_NODE_PARETO_FRONT_SQL = f"""
WITH kv AS ({KV_NODE_VALUE_SQL})
SELECT * FROM kv a
WHERE NOT EXISTS (
  SELECT 1 FROM kv b
  WHERE b.snapshot_date = a.snapshot_date AND b.gb_hours_per_usd >= a.gb_hours_per_usd
    AND b.eff_gbit_per_usd >= a.eff_gbit_per_usd
    AND (b.gb_hours_per_usd > a.gb_hours_per_usd OR b.eff_gbit_per_usd > a.eff_gbit_per_usd))
"""

SSD_IOPS_PER_DEVICE_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL}
SELECT region, snapshot_date, instance AS name, release_year AS year,
       round(storage_read_iops / storage_count, 2) AS iops, 'cloud' AS source
FROM representatives
WHERE cloud = 'aws' AND storage_is_ssd AND storage_read_iops > 0 AND storage_count > 0
UNION
SELECT NULL, NULL, name, year, iops, 'On-Premises'
FROM (VALUES {", ".join(f"('{n}', {y}, {i})" for n, y, i in ONPREM_DRIVES)}) d(name, year, iops)
"""

CORE_COUNT_TREND_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL},
chosen AS (
  SELECT DISTINCT c.* FROM (
    SELECT i.cloud, i.region, i.snapshot_date, {", ".join("i." + c for c in CATALOG_COLUMNS)}
    FROM instance_catalog i JOIN representatives r
      ON i.cloud = r.cloud AND i.region = r.region AND i.snapshot_date = r.snapshot_date AND i.instance = r.instance
    WHERE i.cloud = 'aws' AND r.family IN ({", ".join(f"'{f}'" for f in DEFAULT_CORE_FAMILIES)})
    UNION ALL
    SELECT cloud, region, snapshot_date, {", ".join(CATALOG_COLUMNS)} FROM instance_catalog
    WHERE cloud = 'aws' AND instance IN ({", ".join(f"'{x}'" for x in DEFAULT_CORE_EXTRAS)})) c)
SELECT region, snapshot_date, release_year AS year, arch, family, max(cores) AS max_cores,
       max(price_hour) AS max_price, arg_min(instance, (-cores, instance)) FILTER (WHERE cores IS NOT NULL)
         AS top_instance
FROM chosen GROUP BY region, snapshot_date, release_year, arch, family
"""


def _normalized_sql(benchmark: str, lower_is_better: bool) -> str:
    measure = ("(b.base_value * b.base_price) / (p.value * p.price_hour)" if lower_is_better
               else "(p.value / p.price_hour) / (b.base_value / b.base_price)")
    per_usd = "time_per_usd" if lower_is_better else "value_per_usd"
    return f"""
WITH scores AS (SELECT instance, value FROM bench_scores WHERE benchmark = '{benchmark}'),
paired AS (
  SELECT c.region, c.snapshot_date, c.instance, c.family, c.processor_model, c.arch, c.price_hour, s.value
  FROM instance_catalog c JOIN scores s ON c.instance = s.instance
  WHERE c.cloud = 'aws' AND c.family NOT IN ('m5a', 'c3') AND c.price_hour IS NOT NULL AND c.price_hour <> 0),
base AS (
  SELECT DISTINCT c.region, c.snapshot_date, s.value AS base_value, c.price_hour AS base_price
  FROM instance_catalog c JOIN scores s ON c.instance = s.instance
  WHERE c.cloud = 'aws' AND c.instance = 'c4.2xlarge' AND c.price_hour <> 0)
SELECT p.region, p.snapshot_date, p.instance, p.family,
       CASE WHEN contains(p.processor_model, 'AMD') THEN 'AMD' WHEN p.arch = 'arm64' THEN 'Graviton' ELSE 'Intel' END
         AS vendor,
       p.value, p.price_hour, p.value / p.price_hour AS {per_usd}, {measure} AS normalized
FROM paired p JOIN base b ON p.region = b.region AND p.snapshot_date = b.snapshot_date
"""


NORMALIZED_BENCHMARK_VALUE_SQL = _normalized_sql("specint_full_peak", False)
NORMALIZED_QUERY_TIME_VALUE_SQL = _normalized_sql("tpch_sf10_geomean_time", True)

MEMORY_BANDWIDTH_VALUE_SQL = f"""
WITH {views.REPRESENTATIVES_CTE_SQL},
bandwidth(processor_model, memorybw) AS (VALUES {", ".join(f"('{m}', {b})" for m, b in MEMORY_BANDWIDTH)})
SELECT r.region, r.snapshot_date, r.family, r.instance, r.release_year, r.processor_model, b.memorybw,
       round(3600 * b.memorybw / 1024 / r.price_hour, 0) AS tb_per_usd
FROM representatives r JOIN bandwidth b ON r.processor_model = b.processor_model
WHERE r.cloud = 'aws' AND r.family IN ({", ".join(f"'{f}'" for f in MEMORY_BANDWIDTH_FAMILIES)})
  AND r.price_hour > 0
"""

ACCELERATOR_VALUE_SQL = f"""
WITH alt(instance, alt_price) AS (VALUES {", ".join(f"('{i}', {p})" for i, p in ALT_PRICES)}),
fp32(accelerator_model, fp32) AS (VALUES {", ".join(f"('{m}', {v})" for m, v in FP32_TFLOPS)}),
rows AS (
  SELECT c.*, a.alt_price, coalesce(nullif(c.price_hour, 0), a.alt_price, {DEFAULT_MISSING_PRICE}) AS rank_price
  FROM instance_catalog c LEFT JOIN alt a ON c.instance = a.instance WHERE c.cloud = 'aws'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cloud, region, snapshot_date, family
                               ORDER BY vcpus DESC NULLS LAST, rank_price ASC NULLS LAST, instance) AS rn,
         net_gbitps / nullif(rank_price, 0) AS per_usd
  FROM rows),
pairs AS (
  SELECT cloud, region, snapshot_date, family, max(CASE WHEN rn = 1 THEN per_usd END) AS v1,
         max(CASE WHEN rn = 2 THEN per_usd END) AS v2
  FROM ranked WHERE rn <= 2 GROUP BY cloud, region, snapshot_date, family),
reps AS (
  SELECT r.* FROM ranked r JOIN pairs p
    ON r.cloud = p.cloud AND r.region = p.region AND r.snapshot_date = p.snapshot_date AND r.family = p.family
  WHERE r.rn = CASE WHEN coalesce(CASE WHEN p.v1 = 0 THEN p.v2 > 0 ELSE p.v2 / p.v1 > 1.1 END, false)
                    THEN 2 ELSE 1 END)
SELECT r.region, r.snapshot_date, r.family, r.instance, r.accelerator_model, r.accelerators,
       CASE WHEN contains(r.category, 'GPU') THEN 'GPU' ELSE 'ASIC' END AS type, r.release_year,
       r.accelerators * f.fp32 * 3600 / coalesce(nullif(r.price_hour, 0), r.alt_price) / 1000 AS tflops_hours_per_usd
FROM reps r JOIN fp32 f ON r.accelerator_model = f.accelerator_model
WHERE r.accelerators > 0 AND f.fp32 > 0
"""

SHAPE_PRICE_COMPARISON_SQL = f"""
WITH c AS ({views.COMPARABLE_INSTANCES_SQL}),
best AS (
  SELECT snapshot_date, vcpus, ram_gib, arch, cloud, min(price_hour) AS price_hour,
         arg_min(region, (price_hour, region, instance)) AS region,
         arg_min(instance, (price_hour, region, instance)) AS instance
  FROM c WHERE price_hour > 0 GROUP BY snapshot_date, vcpus, ram_gib, arch, cloud)
SELECT snapshot_date, vcpus, ram_gib, arch, cloud, region, instance, price_hour,
       price_hour / min(price_hour) OVER (PARTITION BY snapshot_date, vcpus, ram_gib, arch) AS relative_price
FROM best
QUALIFY count(*) OVER (PARTITION BY snapshot_date, vcpus, ram_gib, arch) >= 3
"""
