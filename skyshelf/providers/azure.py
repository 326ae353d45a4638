"""Azure: VM resource SKUs, retail price meters and size documentation become catalog rows.

Resource SKUs list each size per location with a name/value capability list;
a capability is read as the value of its last entry, inside the JVM with array
``filter``. Prices are the cheapest Linux pay-as-you-go hourly meter per size,
region and snapshot (a plain partial ``min``). Bandwidth comes from the size
documentation tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..sources.html_pages import written_page_elements
from .common import last_per_key, to_catalog

KEY = ["location", "snapshot_date", "size"]

# Category by the first letter of the size prefix (N, H, L, F, then E/M/G).
CATEGORY_BY_LETTER = [("N", "GPU"), ("H", "HPC"), ("L", "Storage optimized"), ("F", "Compute optimized"),
                      ("E", "Memory optimized"), ("M", "Memory optimized"), ("G", "Memory optimized")]

# General-availability year per series '<PREFIX>_v<N>' ('_v0' for version-less series).
GA_YEAR = [
    ("A_v2", 2016.83), ("B_v0", 2017.92), ("B_v2", 2023.67), ("D_v0", 2014.67), ("D_v2", 2015.67),
    ("D_v3", 2017.5), ("D_v4", 2020.42), ("D_v5", 2021.83), ("D_v6", 2025.08), ("D_v7", 2026.0),
    ("DC_v3", 2022.33), ("DC_v5", 2022.5), ("DC_v6", 2025.67), ("DS_v0", 2015.25), ("DS_v2", 2015.75),
    ("E_v3", 2017.5), ("E_v4", 2020.17), ("E_v5", 2021.83), ("E_v6", 2025.08), ("E_v7", 2026.0),
    ("EC_v5", 2022.5), ("EC_v6", 2025.67), ("F_v0", 2016.42), ("F_v2", 2017.75), ("F_v6", 2024.92),
    ("F_v7", 2026.0), ("FX_v0", 2021.42), ("FX_v2", 2025.33), ("G_v0", 2015.0), ("GS_v0", 2015.67),
    ("HB_v2", 2020.08), ("HB_v3", 2021.17), ("HB_v4", 2023.42), ("HB_v5", 2025.83), ("HC_v0", 2019.42),
    ("HX_v0", 2023.42), ("L_v0", 2017.17), ("L_v2", 2019.08), ("L_v3", 2022.42), ("L_v4", 2025.25),
    ("M_v0", 2017.92), ("M_v2", 2019.33), ("M_v3", 2023.83), ("NC_v3", 2018.17), ("NC_v4", 2022.42),
    ("NC_v5", 2024.17), ("ND_v2", 2020.17), ("ND_v4", 2021.42), ("ND_v5", 2023.58), ("ND_v6", 2025.17),
    ("NP_v0", 2021.33), ("NV_v2", 2018.67), ("NV_v3", 2019.58), ("NV_v4", 2020.17), ("NV_v5", 2022.5),
    ("PB_v0", 2019.0),
]

# Memory of a GPU slice, overriding count x per-GPU memory for partitioned sizes.
GPU_SLICE_GIB = [("NV4as_v4", 2.0), ("NV8as_v4", 4.0), ("NV16as_v4", 8.0), ("NV6ads_A10_v5", 4.0),
                 ("NV12ads_A10_v5", 8.0), ("NV18ads_A10_v5", 12.0)]

SPOT_WORDS = ["Spot", "Low Priority"]
PRODUCT_EXCLUDES = ["Windows", "Cloud Services"]


def cap(name: str, caps: Column | None = None) -> Column:
    """The value of the last capability entry named ``name`` (exact case), or NULL."""
    caps = F.col("capabilities") if caps is None else caps
    return F.try_element_at(F.filter(caps, lambda c: c["name"] == name), F.lit(-1))["value"]


def _number(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def _integer(c: Column) -> Column:
    d = _number(c)
    return F.when(d == F.floor(d), d.cast("long"))


def vm_rows(skus: DataFrame) -> DataFrame:
    """Virtual-machine SKUs, one per (location, snapshot_date, size): the greatest pos wins."""
    vms = skus.where(F.col("resource_type") == "virtualMachines").select(*KEY, "name", "pos", "capabilities")
    return last_per_key(vms, KEY, ["pos"])


def spec_columns() -> list[Column]:
    vcpus = _integer(cap("vCPUs"))
    per_core = F.coalesce(F.nullif(_integer(cap("vCPUsPerCore")), F.lit(0)), F.lit(1).cast("long"))
    cores = F.when(F.coalesce(vcpus, F.lit(0)) != 0,
                   F.greatest(F.lit(1).cast("long"), F.floor(vcpus / per_core).cast("long")))
    bytes_per_s = _number(cap("UncachedDiskBytesPerSecond"))
    return [vcpus.alias("vcpus"), _number(cap("MemoryGB")).alias("ram_gib"),
            F.coalesce(_number(cap("vCPUsAvailable")), vcpus.cast("double")).alias("vcpus_base"),
            cores.alias("cores"),
            F.when(cap("CpuArchitectureType") == "Arm64", F.lit("arm64")).otherwise(F.lit("x86_64")).alias("arch"),
            F.coalesce(_integer(cap("GPUs")), F.lit(0).cast("long")).alias("gpus"),
            F.nullif(_integer(cap("UncachedDiskIOPS")), F.lit(0)).alias("ebs_iops"),
            F.nullif(round_half_up(bytes_per_s * 8 / 1e9, 3), F.lit(0.0)).alias("ebs_gbitps")]


def vm_specs(skus: DataFrame) -> DataFrame:
    return vm_rows(skus).select(*KEY, *spec_columns())


def family_of(size: Column) -> Column:
    parts = r"^([A-Za-z]+)([0-9]+)(?:-[0-9]+)?(.*)$"
    matched = size.rlike(parts)
    return F.when(matched, F.concat(F.regexp_extract(size, parts, 1), F.regexp_extract(size, parts, 3))) \
        .otherwise(size)


def prefix_of(size: Column) -> Column:
    p = F.regexp_extract(size, r"^([A-Za-z]+?)[0-9]", 1)
    return F.when(p != "", F.upper(p)).otherwise(F.upper(size))


def category_of(size: Column) -> Column:
    first = F.substring(prefix_of(size), 1, 1)
    out = None
    for letter, cat in CATEGORY_BY_LETTER:
        out = F.when(first == letter, F.lit(cat)) if out is None else out.when(first == letter, F.lit(cat))
    return out.otherwise(F.lit("General purpose"))


def family_category(skus: DataFrame) -> DataFrame:
    sizes = skus.where(F.col("resource_type") == "virtualMachines").select("size").distinct()
    return sizes.select("size", family_of(F.col("size")).alias("family"), category_of(F.col("size")).alias("category"))


def storage_columns() -> list[Column]:
    nvme = F.coalesce(_integer(cap("NvmeDiskSizeInMiB")), F.lit(0).cast("long"))
    per = F.coalesce(_integer(cap("NvmeSizePerDiskInMiB")), F.lit(0).cast("long"))
    temp = F.coalesce(_integer(cap("MaxResourceVolumeMB")), F.lit(0).cast("long"))
    has_nvme = nvme > 0
    has_temp = ~has_nvme & (temp > 0)
    count = F.when(per > 0, F.greatest(F.lit(1).cast("long"), F.floor(nvme / per).cast("long"))).otherwise(F.lit(1))
    return [
        F.when(has_nvme, F.bround(nvme / 1024.0, 0)).when(has_temp, F.bround(temp / 1024.0, 0)).cast("long")
        .alias("storage_gb"),
        F.when(has_nvme, count).when(has_temp, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("storage_count"),
        F.when(has_nvme | has_temp, F.lit(True)).alias("storage_is_ssd"),
        F.when(has_nvme, F.lit(True)).when(has_temp, F.lit(False)).alias("storage_is_nvme"),
        F.when(has_nvme, F.nullif(_integer(cap("NvmeMaxReadIops")), F.lit(0))).alias("storage_read_iops"),
        F.when(has_nvme, F.nullif(_integer(cap("NvmeMaxWriteIops")), F.lit(0))).alias("storage_write_iops"),
    ]


def local_storage(skus: DataFrame) -> DataFrame:
    return vm_rows(skus).select(*KEY, *storage_columns())


def retirement_date() -> Column:
    text = F.trim(cap("RetirementDateUtc"))
    return F.when(text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(text, "M/d/yyyy"))


def current_column(as_of: Column) -> Column:
    retired = F.coalesce(retirement_date() < as_of, F.lit(False))
    return ~(F.col("size").endswith("Promo") | retired)


def currency(skus: DataFrame, as_of: str | None = None) -> DataFrame:
    """Whether each size is current as of ``as_of`` (default: its own snapshot date)."""
    when = F.lit(as_of).cast("date") if as_of else F.col("snapshot_date")
    return vm_rows(skus).select(*KEY, retirement_date().alias("retirement_date"),
                                current_column(when).alias("is_current"))


def cheapest_prices(meters: DataFrame) -> DataFrame:
    """Cheapest Linux pay-as-you-go hourly price per (region, snapshot, SKU name)."""
    spot = F.lit(False)
    for column in ("product_name", "meter_name", "sku_name"):
        for word in SPOT_WORDS:
            spot = spot | F.coalesce(F.col(column).contains(word), F.lit(False))
    excluded = F.lit(False)
    for word in PRODUCT_EXCLUDES:
        excluded = excluded | F.coalesce(F.col("product_name").contains(word), F.lit(False))
    kept = meters.where((F.col("unit_of_measure") == "1 Hour") & (F.col("price_type") == "Consumption")
                        & F.col("arm_sku_name").isNotNull() & (F.col("retail_price") != 0) & ~spot & ~excluded)
    return kept.groupBy("arm_region_name", "snapshot_date", "arm_sku_name").agg(
        F.min("retail_price").alias("price_hour"))


def network_bandwidth(doc_pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Network Gbit/s per (snapshot_date, size) from size tables with a Mbps column."""
    el = (elements if elements is not None else written_page_elements(doc_pages, "azure")).where(
        F.col("kind") == "tr")

    def first_idx(cells, pred):
        return F.nullif(F.array_position(F.transform(cells, pred), True), F.lit(0))

    heads = el.where(F.col("row_idx") == 0).select(
        "page_id", "table_idx",
        first_idx(F.col("cells"), lambda c: F.lower(c).contains("size")).alias("scol"),
        first_idx(F.col("cells"), lambda c: F.lower(c).contains("mbps") | F.lower(c).contains("mb/s")).alias("bcol"))
    heads = heads.where(F.col("scol").isNotNull() & F.col("bcol").isNotNull())
    rows = el.join(heads, ["page_id", "table_idx"]).where(F.col("row_idx") > 0)
    size = F.trim(F.get(F.col("cells"), F.col("scol") - 1))
    bw = F.regexp_extract(F.replace(F.get(F.col("cells"), F.col("bcol") - 1), F.lit(","), F.lit("")),
                          r"([0-9]+(?:\.[0-9]+)?)", 1)
    kept = rows.where(size.startswith("Standard_") & (bw != "")).select(
        "snapshot_date", "url", "pos", F.substr(size, F.lit(len("Standard_") + 1)).alias("size"),
        (bw.cast("double") / 1000.0).alias("net_gbitps"))
    return last_per_key(kept, ["snapshot_date", "size"], ["url", "pos"]).select("snapshot_date", "size", "net_gbitps")


def accelerator_columns(name: Column, gpus: Column, size: Column) -> list[Column]:
    """GPU model and memory from the first matching name rule; slice memory overrides count x memory."""
    nc = name.startswith("Standard_NC")
    nd = name.startswith("Standard_ND")
    nv = name.startswith("Standard_NV")
    # (condition, model, GiB per GPU), first match wins.
    rules = [
        (name.contains("_H200"), F.lit("NVIDIA H200"), F.lit(141.0)),
        (name.contains("_H100"), F.when(nc, F.lit("NVIDIA H100 NVL")).otherwise(F.lit("NVIDIA H100 SXM")),
         F.when(nc, F.lit(94.0)).otherwise(F.lit(80.0))),
        (name.contains("_A100"), F.lit("NVIDIA A100"), F.lit(80.0)),
        (name.contains("_A10"), F.lit("NVIDIA A10"), F.lit(24.0)),
        (name.contains("_T4"), F.lit("NVIDIA Tesla T4"), F.lit(16.0)),
        (nc & name.endswith("_v3"), F.lit("NVIDIA Tesla V100"), F.lit(16.0)),
        (nd & name.endswith("_v4"), F.lit("NVIDIA A100"), F.lit(40.0)),
        (nd & name.endswith("_v2"), F.lit("NVIDIA Tesla V100"), F.lit(32.0)),
        (nv & (name.endswith("_v2") | name.endswith("_v3")), F.lit("NVIDIA Tesla M60"), F.lit(8.0)),
        (nv & name.endswith("_v4"), F.lit("AMD Radeon Instinct MI25"), F.lit(16.0)),
        (name.startswith("Standard_NP"), F.lit("Xilinx Alveo U250"), F.lit(64.0)),
    ]
    model, per_gpu = None, None
    for cond, m, g in rules:
        model = F.when(cond, m) if model is None else model.when(cond, m)
        per_gpu = F.when(cond, g) if per_gpu is None else per_gpu.when(cond, g)
    has = gpus > 0
    slice_gib = None
    for s, g in GPU_SLICE_GIB:
        slice_gib = F.when(size == s, F.lit(g)) if slice_gib is None else slice_gib.when(size == s, F.lit(g))
    gib = F.coalesce(slice_gib, gpus * per_gpu)
    return [F.when(has, gpus).otherwise(F.lit(0).cast("long")).alias("accelerators"),
            F.when(has, model).alias("accelerator_model"), F.when(has & model.isNotNull(), gib).alias("accelerator_gib")]


def accelerators(skus: DataFrame) -> DataFrame:
    rows = vm_rows(skus).select(*KEY, "name", _integer_or_zero(cap("GPUs")).alias("gpus"))
    return rows.select(*KEY, *accelerator_columns(F.concat(F.lit("Standard_"), F.col("size")), F.col("gpus"),
                                                  F.col("size")))


def _integer_or_zero(c: Column) -> Column:
    return F.coalesce(_integer(c), F.lit(0).cast("long"))


def processor_of(size: Column, arch: Column) -> Column:
    rest = F.regexp_extract(size, r"^[A-Za-z]+[0-9]+(?:-[0-9]+)?(.*)$", 1)
    parts = F.filter(F.split(rest, "_"), lambda p: p != "")
    first = F.get(parts, 0)
    feats = F.when(first.isNotNull() & ~first.rlike(r"^v[0-9]+$"), first).otherwise(F.lit(""))
    ver = F.regexp_extract(rest, r"(?:^|_)v([0-9]+)(?:_|$)", 1)
    version = F.when(ver != "", ver.cast("int")).otherwise(F.lit(0))
    return (F.when(arch == "arm64", F.when(version >= 6, F.lit("Azure Cobalt 100")).otherwise(F.lit("Ampere Altra")))
            .when(feats.contains("a"), F.lit("AMD EPYC")).otherwise(F.lit("Intel Xeon")))


def release_year_of(size: Column) -> Column:
    ver = F.regexp_extract(size, r"_v([0-9]+)", 1)
    key = F.concat(prefix_of(size), F.lit("_v"), F.when(ver != "", ver.cast("int").cast("string"))
                   .otherwise(F.lit("0")))
    out = None
    for k, year in GA_YEAR:
        out = F.when(key == k, F.lit(year)) if out is None else out.when(key == k, F.lit(year))
    return out


def azure_catalog(skus: DataFrame, meters: DataFrame, doc_pages: DataFrame) -> DataFrame:
    """Catalog rows per (location, snapshot)."""
    vms = vm_rows(skus)
    size = F.col("size")
    specs = vms.select(*KEY, *spec_columns(), *storage_columns(),
                       current_column(F.col("snapshot_date")).alias("is_current"))
    specs = specs.select("*", *accelerator_columns(F.concat(F.lit("Standard_"), size), F.col("gpus"), size))
    prices = cheapest_prices(meters).select(
        F.col("arm_region_name").alias("location"), "snapshot_date", F.col("arm_sku_name").alias("_sku"),
        "price_hour")
    rows = specs.withColumn("_sku", F.concat(F.lit("Standard_"), size)).join(
        prices, ["location", "snapshot_date", "_sku"], "left").join(
        network_bandwidth(doc_pages), ["snapshot_date", "size"], "left")
    out = rows.select(
        "location", "snapshot_date", size.alias("instance"), family_of(size).alias("family"),
        category_of(size).alias("category"), "price_hour", "ram_gib", "vcpus", "vcpus_base", "cores",
        processor_of(size, F.col("arch")).alias("processor_model"), "arch", "net_gbitps",
        F.col("net_gbitps").alias("net_peak_gbitps"), "storage_gb", "storage_count", "storage_is_ssd",
        "storage_is_nvme", "ebs_iops", "ebs_gbitps", F.col("ebs_iops").alias("ebs_peak_iops"),
        F.col("ebs_gbitps").alias("ebs_peak_gbitps"), "accelerators", "accelerator_model", "accelerator_gib",
        "is_current", "storage_read_iops", "storage_write_iops", release_year_of(size).alias("release_year"))
    return to_catalog(out, "azure", region="location")


# The cheapest-price rule in plain SQL over the retail meter table, for cross-checking the DataFrame plan.
CHEAPEST_PRICES_SQL = """
SELECT arm_region_name, snapshot_date, arm_sku_name, min(retail_price) AS price_hour
FROM retail_meters
WHERE unit_of_measure = '1 Hour' AND price_type = 'Consumption' AND arm_sku_name IS NOT NULL
  AND retail_price <> 0
  AND NOT (coalesce(contains(product_name, 'Spot'), false) OR coalesce(contains(meter_name, 'Spot'), false)
           OR coalesce(contains(sku_name, 'Spot'), false) OR coalesce(contains(product_name, 'Low Priority'), false)
           OR coalesce(contains(meter_name, 'Low Priority'), false)
           OR coalesce(contains(sku_name, 'Low Priority'), false)
           OR coalesce(contains(product_name, 'Windows'), false)
           OR coalesce(contains(product_name, 'Cloud Services'), false))
GROUP BY arm_region_name, snapshot_date, arm_sku_name
"""


# The VM spec rules in plain SQL over the resource SKU table, for cross-checking the DataFrame plan.
VM_SPECS_SQL = """
WITH vms AS (
  SELECT * FROM vm_skus WHERE resource_type = 'virtualMachines'
  QUALIFY row_number() OVER (PARTITION BY location, snapshot_date, size ORDER BY pos DESC) = 1),
caps AS (
  SELECT location, snapshot_date, size,
         list_filter(capabilities, lambda c: c.name = 'vCPUs')[-1].value AS vcpus_t,
         list_filter(capabilities, lambda c: c.name = 'MemoryGB')[-1].value AS mem_t,
         list_filter(capabilities, lambda c: c.name = 'vCPUsAvailable')[-1].value AS avail_t,
         list_filter(capabilities, lambda c: c.name = 'vCPUsPerCore')[-1].value AS per_t,
         list_filter(capabilities, lambda c: c.name = 'CpuArchitectureType')[-1].value AS arch_t,
         list_filter(capabilities, lambda c: c.name = 'GPUs')[-1].value AS gpus_t,
         list_filter(capabilities, lambda c: c.name = 'UncachedDiskIOPS')[-1].value AS iops_t,
         list_filter(capabilities, lambda c: c.name = 'UncachedDiskBytesPerSecond')[-1].value AS bytes_t
  FROM vms),
nums AS (
  SELECT location, snapshot_date, size, TRY_CAST(trim(vcpus_t) AS BIGINT) AS vcpus,
         TRY_CAST(trim(mem_t) AS DOUBLE) AS ram_gib, TRY_CAST(trim(avail_t) AS DOUBLE) AS avail,
         coalesce(nullif(TRY_CAST(trim(per_t) AS BIGINT), 0), 1) AS per_core, arch_t,
         coalesce(TRY_CAST(trim(gpus_t) AS BIGINT), 0) AS gpus, TRY_CAST(trim(iops_t) AS BIGINT) AS iops,
         TRY_CAST(trim(bytes_t) AS DOUBLE) AS bytes
  FROM caps)
SELECT location, snapshot_date, size, vcpus, ram_gib, coalesce(avail, CAST(vcpus AS DOUBLE)) AS vcpus_base,
       CASE WHEN coalesce(vcpus, 0) <> 0 THEN greatest(1, vcpus // per_core) END AS cores,
       CASE WHEN arch_t = 'Arm64' THEN 'arm64' ELSE 'x86_64' END AS arch, gpus,
       nullif(iops, 0) AS ebs_iops, nullif(round(bytes * 8 / 1e9, 3), 0) AS ebs_gbitps
FROM nums
"""

FAMILY_CATEGORY_SQL = r"""
WITH sizes AS (SELECT DISTINCT size FROM vm_skus WHERE resource_type = 'virtualMachines'),
parts AS (
  SELECT size, regexp_extract(size, '^([A-Za-z]+)([0-9]+)(?:-[0-9]+)?(.*)$', ['letters', 'digits', 'rest']) AS m,
         upper(regexp_extract(size, '^([A-Za-z]+?)[0-9]', 1)) AS p
  FROM sizes)
SELECT size, CASE WHEN m.letters <> '' THEN m.letters || m.rest ELSE size END AS family,
       CASE left(CASE WHEN p <> '' THEN p ELSE upper(size) END, 1)
            WHEN 'N' THEN 'GPU' WHEN 'H' THEN 'HPC' WHEN 'L' THEN 'Storage optimized' WHEN 'F' THEN 'Compute optimized'
            WHEN 'E' THEN 'Memory optimized' WHEN 'M' THEN 'Memory optimized' WHEN 'G' THEN 'Memory optimized'
            ELSE 'General purpose' END AS category
FROM parts
"""

_VM_CAPS_SQL = """
vms AS (
  SELECT * FROM vm_skus WHERE resource_type = 'virtualMachines'
  QUALIFY row_number() OVER (PARTITION BY location, snapshot_date, size ORDER BY pos DESC) = 1)
"""


def _cap_sql(name: str) -> str:
    return f"list_filter(capabilities, lambda c: c.name = '{name}')[-1].value"


LOCAL_STORAGE_SQL = f"""
WITH {_VM_CAPS_SQL},
nums AS (
  SELECT location, snapshot_date, size,
         coalesce(TRY_CAST(trim({_cap_sql('NvmeDiskSizeInMiB')}) AS BIGINT), 0) AS nvme,
         coalesce(TRY_CAST(trim({_cap_sql('NvmeSizePerDiskInMiB')}) AS BIGINT), 0) AS per,
         coalesce(TRY_CAST(trim({_cap_sql('MaxResourceVolumeMB')}) AS BIGINT), 0) AS temp,
         nullif(TRY_CAST(trim({_cap_sql('NvmeMaxReadIops')}) AS BIGINT), 0) AS r,
         nullif(TRY_CAST(trim({_cap_sql('NvmeMaxWriteIops')}) AS BIGINT), 0) AS w
  FROM vms)
SELECT location, snapshot_date, size,
       CASE WHEN nvme > 0 THEN CAST(round_even(nvme / 1024.0, 0) AS BIGINT)
            WHEN temp > 0 THEN CAST(round_even(temp / 1024.0, 0) AS BIGINT) END AS storage_gb,
       CASE WHEN nvme > 0 THEN CASE WHEN per > 0 THEN greatest(1, nvme // per) ELSE 1 END
            WHEN temp > 0 THEN 1 ELSE 0 END AS storage_count,
       CASE WHEN nvme > 0 OR temp > 0 THEN true END AS storage_is_ssd,
       CASE WHEN nvme > 0 THEN true WHEN temp > 0 THEN false END AS storage_is_nvme,
       CASE WHEN nvme > 0 THEN r END AS storage_read_iops, CASE WHEN nvme > 0 THEN w END AS storage_write_iops
FROM nums
"""

CURRENCY_SQL = f"""
WITH {_VM_CAPS_SQL},
dated AS (
  SELECT location, snapshot_date, size, trim({_cap_sql('RetirementDateUtc')}) AS t FROM vms),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 THEN TRY_CAST(try_strptime(t, '%m/%d/%Y') AS DATE) END AS retirement_date
  FROM dated)
SELECT location, snapshot_date, size, retirement_date,
       NOT (ends_with(size, 'Promo') OR coalesce(retirement_date < snapshot_date, false)) AS is_current
FROM parsed
"""
