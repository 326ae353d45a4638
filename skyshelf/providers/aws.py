"""AWS: price list, instance-type API listing, release timeline and storage docs become catalog rows.

Scope is (region_code, snapshot_date). The two price-list tables are the
largest inputs, so both are reduced per SKU before they meet: the product side
finds each SKU's last entry from four narrow columns and joins back only the
qualifying Linux on-demand rows, the terms side keeps one USD value per SKU
with a partial ``max_by``. All later steps run on one row per instance type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..sources.feeds import as_long, feed_records
from ..sources.html_pages import written_page_elements
from .aws_specs import BURST_CREDITS
from .common import last_per_key, to_catalog

SCOPE = ["region_code", "snapshot_date"]
TYPE_KEY = SCOPE + ["instance_type"]

HOURS_PER_YEAR = 8760
COMPUTE_FAMILIES = ["Compute Instance", "Compute Instance (bare metal)"]
# Price-list attribute values of a Linux, shared-tenancy, on-demand product.
LINUX_ON_DEMAND = {
    "operating_system": "Linux", "tenancy": "Shared", "license_model": "No License required",
    "pre_installed_sw": "NA", "capacity_status": "Used", "market_option": "OnDemand",
}
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December"]
STORAGE_HEADING = "Instance store specifications"

PRICE_COLUMNS = ["region_code", "snapshot_date", "instance_type", "sku", "price_hour", "vcpus", "memory_text",
                 "physical_processor", "category", "is_current"]


def on_demand_prices(products: DataFrame, terms: DataFrame) -> DataFrame:
    """Linux on-demand hourly USD price and price-list attributes per instance type and scope."""
    sku_key = SCOPE + ["sku"]
    last_pos = products.groupBy(*sku_key).agg(F.max("file_pos").alias("file_pos"))
    cond = F.col("product_family").isin(*COMPUTE_FAMILIES) & F.col("instance_type").isNotNull()
    for column, value in LINUX_ON_DEMAND.items():
        cond = cond & (F.col(column) == value)
    qualifying = products.where(cond).select(
        *sku_key, "file_pos", "instance_type", "vcpu", "memory", "physical_processor", "instance_family",
        "current_generation")
    # A SKU listed twice is described by its last entry; it must be the qualifying one. Comparing the
    # positions outside the join key keeps the partitioning by SKU for the join with the terms.
    latest = qualifying.join(last_pos.withColumnRenamed("file_pos", "last_pos"), sku_key).where(
        F.col("file_pos") >= F.col("last_pos")).drop("last_pos")
    # The USD value of each SKU's last on-demand dimension; numbers of fixed width keep it a hash aggregate.
    dims = terms.where((F.col("term_type") == "OnDemand") & F.col("price_per_unit.USD").isNotNull()).select(
        *sku_key, "file_pos", F.trim(F.col("price_per_unit.USD")).try_cast("double").alias("usd"))
    usd = dims.groupBy(*sku_key).agg(F.max_by("usd", "file_pos").alias("price_hour"))
    priced = latest.join(usd.where(F.col("price_hour").isNotNull()), sku_key)
    rows = priced.select(
        *SCOPE, "instance_type", "sku", "file_pos", "price_hour",
        F.trim(F.col("vcpu")).try_cast("long").alias("vcpus"), F.col("memory").alias("memory_text"),
        "physical_processor", F.col("instance_family").alias("category"),
        (F.col("current_generation") == "Yes").alias("is_current"))
    # Several SKUs of one type: the one listed last in the file wins.
    return last_per_key(rows, TYPE_KEY, ["file_pos"]).select(*PRICE_COLUMNS)


def release_years(pages: DataFrame) -> DataFrame:
    """Fractional release year per (snapshot_date, instance_type) from the release timeline pages."""
    recs = feed_records(pages, "aws")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.col("e.release_month"))
    year = as_long(F.col("e.release_year"))
    rows = recs.where(F.col("e.instance_type").isNotNull() & (month > 0) & year.isNotNull()).select(
        "snapshot_date", "fetched_at", "page_id", "entry_pos", F.col("e.instance_type").alias("instance_type"),
        round_half_up(year + (month - 1) / F.lit(12.0), 2).alias("release_year"))
    return last_per_key(rows, ["snapshot_date", "instance_type"], ["fetched_at", "page_id", "entry_pos"]).select(
        "snapshot_date", "instance_type", "release_year")


def latest_specs(specs: DataFrame, *columns: str) -> DataFrame:
    """The named columns per (region_code, snapshot_date, instance_type), from the last row by (page_no, pos).

    No other columns are read or shuffled.
    """
    return last_per_key(specs.select(*TYPE_KEY, "page_no", "pos", *columns), TYPE_KEY, ["page_no", "pos"])


def _family(itype: Column) -> Column:
    return F.substring_index(itype, ".", 1)


def burst_baseline_column(itype: Column, vcpus: Column) -> Column:
    """Sustained vCPUs: 0.4 x vCPUs for flex families, burst credits / 60, else vCPUs."""
    family = _family(itype)
    flex = F.coalesce(F.get(F.split(family, "-"), 1) == "flex", F.lit(False))
    size = F.when(itype.contains("."), F.substr(itype, F.instr(itype, ".") + 1)).otherwise(F.lit(""))
    credits = F.create_map(*[x for k, v in BURST_CREDITS.items() for x in (F.lit(k), F.lit(v))])
    per_hour = F.try_element_at(credits, F.concat(family, F.lit("."), size))
    return (F.when(flex, 0.4 * vcpus).when(per_hour.isNotNull(), per_hour / 60.0)
            .otherwise(vcpus.cast("double")))


def burst_baseline(specs: DataFrame) -> DataFrame:
    s = latest_specs(specs, "vcpu_info")
    vcpus = F.col("vcpu_info.default_vcpus")
    return s.select(*TYPE_KEY, _family(F.col("instance_type")).alias("family"), vcpus.alias("vcpus"),
                    burst_baseline_column(F.col("instance_type"), vcpus).alias("vcpus_base"))


def _leading_int(text: Column) -> Column:
    """The first space-separated word of ``text`` when it is an integer, else NULL."""
    word = F.substring_index(text, " ", 1)
    return F.when(word.rlike(r"^[0-9]+$"), word.cast("long"))


def network_columns(info: Column) -> tuple[Column, Column]:
    """(baseline, peak) Gbit/s summed over cards and capped by the advertised integer figure."""
    def add(acc, card):
        has_base = card["baseline_gbps"].isNotNull()
        perf = _leading_int(card["performance"]).cast("double")
        base_add = F.when(has_base, card["baseline_gbps"]).otherwise(perf)
        peak_add = F.when(has_base, card["peak_gbps"]).otherwise(perf)
        base = F.when(base_add.isNull(), acc["b"]).otherwise(F.coalesce(acc["b"], F.lit(0.0)) + base_add)
        peak = F.when(peak_add.isNull(), acc["p"]).otherwise(F.coalesce(acc["p"], F.lit(0.0)) + peak_add)
        return F.struct(base.alias("b"), peak.alias("p"))

    zero = F.struct(F.lit(None).cast("double").alias("b"), F.lit(None).cast("double").alias("p"))
    sums = F.aggregate(info["cards"], zero, add)
    cap = _leading_int(info["network_performance"]).cast("double")

    def capped(v):
        return F.when(cap.isNull() | v.isNull(), v).otherwise(F.least(v, cap))

    return capped(sums["b"]), capped(sums["p"])


def network(specs: DataFrame) -> DataFrame:
    base, peak = network_columns(F.col("network_info"))
    return latest_specs(specs, "network_info").select(*TYPE_KEY, base.alias("net_gbitps"), peak.alias("net_peak_gbitps"))


# Listing columns that describe devices; the first one with a device counts.
DEVICE_BLOCKS = ["gpu_info", "neuron_info", "fpga_info", "media_info"]


def accelerator_columns() -> tuple[Column, Column, Column]:
    """(count, model, GiB) from the first present GPU, Neuron, FPGA or media block with a device."""
    blocks = [(b, b != "neuron_info") for b in DEVICE_BLOCKS]
    chosen = F.coalesce(*[
        F.when(F.coalesce(F.size(F.col(f"{b}.devices")) > 0, F.lit(False)),
               F.struct(F.get(F.col(f"{b}.devices"), 0).alias("d"), F.col(f"{b}.total_memory_mib").alias("mem"),
                        F.lit(mfr).alias("mfr")))
        for b, mfr in blocks])
    d = chosen["d"]
    count = F.when(chosen.isNull(), F.lit(0).cast("long")).otherwise(
        F.greatest(F.coalesce(d["count"], F.lit(0).cast("long")), F.lit(1).cast("long")))
    model = F.when(chosen["mfr"], F.concat(d["manufacturer"], F.lit(" "), d["name"])).otherwise(d["name"])
    return count, model, chosen["mem"] / 1024.0


def accelerators(specs: DataFrame) -> DataFrame:
    count, model, gib = accelerator_columns()
    return latest_specs(specs, *DEVICE_BLOCKS).select(
        *TYPE_KEY, count.alias("accelerators"), model.alias("accelerator_model"), gib.alias("accelerator_gib"))


def ebs_columns() -> list[Column]:
    e = F.col("ebs_info")
    return [F.nullif(e["baseline_iops"], F.lit(0)).alias("ebs_iops"),
            (F.nullif(e["baseline_mbps"], F.lit(0)) / 1000.0).alias("ebs_gbitps"),
            F.nullif(e["maximum_iops"], F.lit(0)).alias("ebs_peak_iops"),
            (F.nullif(e["maximum_mbps"], F.lit(0)) / 1000.0).alias("ebs_peak_gbitps")]


def ebs_limits(specs: DataFrame) -> DataFrame:
    return latest_specs(specs, "ebs_info").select(*TYPE_KEY, *ebs_columns())


STORAGE_BLOCKS = ["instance_storage_supported", "instance_storage_info"]


def storage_columns() -> list[Column]:
    info = F.col("instance_storage_info")
    has = (F.coalesce(F.col("instance_storage_supported"), F.lit(False))
           & F.coalesce(F.size(info["disks"]) > 0, F.lit(False)))
    disk = F.get(info["disks"], 0)
    return [F.when(has, disk["size_gb"] * disk["count"]).otherwise(F.lit(0).cast("long")).alias("storage_gb"),
            F.when(has, disk["count"]).otherwise(F.lit(0).cast("long")).alias("storage_count"),
            F.when(has, disk["type"] == "ssd").alias("storage_is_ssd"),
            F.when(has, info["nvme_support"].isin("supported", "required")).alias("storage_is_nvme")]


def local_storage(specs: DataFrame) -> DataFrame:
    return latest_specs(specs, *STORAGE_BLOCKS).select(*TYPE_KEY, *storage_columns())


def _memory_from_text(text: Column) -> Column:
    return F.replace(F.substring_index(text, " ", 1), F.lit(","), F.lit("")).try_cast("double")


def memory_and_arch(prices: DataFrame, specs: DataFrame) -> DataFrame:
    """Memory GiB and architecture per priced type: price-list text first for memory, API first for arch."""
    s = latest_specs(specs, "memory_mib", "supported_architectures").withColumn("has_specs", F.lit(True))
    joined = prices.join(s, TYPE_KEY, "left")
    has = F.coalesce(F.col("has_specs"), F.lit(False))
    graviton = F.coalesce(F.col("physical_processor").contains("Graviton"), F.lit(False))
    arch = F.when(has, F.try_element_at(F.col("supported_architectures"), F.lit(-1))).otherwise(
        F.when(graviton, F.lit("arm64")).otherwise(F.lit("x86_64")))
    ram = F.coalesce(_memory_from_text(F.col("memory_text")), F.col("memory_mib") / 1024.0)
    return joined.select(*TYPE_KEY, ram.alias("ram_gib"), arch.alias("arch"), has.alias("has_specs"))


def storage_iops(doc_pages: DataFrame, elements: DataFrame | None = None) -> DataFrame:
    """Read and write IOPS per (snapshot_date, instance) from the instance-store table of the docs."""
    el = elements if elements is not None else written_page_elements(doc_pages, "aws")
    h2 = el.where((F.col("kind") == "h2") & (F.col("text") == STORAGE_HEADING)).groupBy("page_id").agg(
        F.min("pos").alias("h2_pos"))
    starts = el.where(F.col("kind") == "tr").groupBy("page_id", "table_idx").agg(F.min("pos").alias("start"))
    first_table = starts.join(h2, "page_id").where(F.col("start") > F.col("h2_pos")).groupBy("page_id").agg(
        F.min_by("table_idx", "start").alias("table_idx"))
    rows = el.join(first_table, ["page_id", "table_idx"]).where(
        (F.col("kind") == "tr") & (F.col("td_count") >= 4) & (F.size("cells") >= 4))
    cell = F.trim(F.get(F.col("cells"), 3))
    left = F.substring_index(cell, "/", 1)
    right = F.when(cell.contains("/"), F.substr(cell, F.instr(cell, "/") + 1)).otherwise(left)
    ldig = F.regexp_replace(left, "[^0-9]", "")
    rdig = F.regexp_replace(right, "[^0-9]", "")
    empty = cell == ""
    kept = rows.where(empty | ((ldig != "") & (rdig != ""))).select(
        "snapshot_date", "fetched_at", "page_id", "pos",
        F.trim(F.get(F.col("cells_tight"), 0)).alias("instance"),
        F.when(~empty, ldig.cast("long")).alias("read_iops"), F.when(~empty, rdig.cast("long")).alias("write_iops"))
    return last_per_key(kept, ["snapshot_date", "instance"], ["fetched_at", "page_id", "pos"]).select(
        "snapshot_date", "instance", "read_iops", "write_iops")


HARDWARE = ["vcpus", "cores", "arch", "ram_gib", "net_gbitps", "net_peak_gbitps", "storage_gb", "storage_count",
            "storage_is_ssd", "storage_is_nvme", "ebs_iops", "ebs_gbitps", "ebs_peak_iops", "ebs_peak_gbitps",
            "accelerators", "accelerator_model", "accelerator_gib"]


def hardware_records(prices: DataFrame, specs: DataFrame, retired: DataFrame) -> DataFrame:
    """Each priced type's whole hardware record: from the API, else the retired snapshot, else the price list.

    The three candidates are built as structs and one is chosen whole, so a
    record never mixes fields of two sources.
    """
    s = latest_specs(specs, "vcpu_info", "supported_architectures", "memory_mib", "network_info", "ebs_info",
                     *STORAGE_BLOCKS, *DEVICE_BLOCKS)
    base, peak = network_columns(F.col("network_info"))
    count, model, gib = accelerator_columns()
    api = s.select(*TYPE_KEY, F.struct(
        F.col("vcpu_info.default_vcpus").alias("vcpus"), F.col("vcpu_info.default_cores").alias("cores"),
        F.try_element_at(F.col("supported_architectures"), F.lit(-1)).alias("arch"),
        (F.col("memory_mib") / 1024.0).alias("ram_gib"), base.alias("net_gbitps"), peak.alias("net_peak_gbitps"),
        *storage_columns(), *ebs_columns(), count.alias("accelerators"), model.alias("accelerator_model"),
        gib.alias("accelerator_gib")).alias("api"))
    # The retired snapshot is a small lookup; AQE broadcasts it from its measured size.
    old = retired.select("instance_type", F.struct(*[F.col(c) for c in HARDWARE]).alias("old"))
    joined = prices.join(api, TYPE_KEY, "left").join(old, "instance_type", "left")
    text_ram = _memory_from_text(F.col("memory_text"))
    graviton = F.coalesce(F.col("physical_processor").contains("Graviton"), F.lit(False))
    listed = F.struct(
        F.col("vcpus").alias("vcpus"), F.lit(None).cast("long").alias("cores"),
        F.when(graviton, F.lit("arm64")).otherwise(F.lit("x86_64")).alias("arch"), text_ram.alias("ram_gib"),
        *[F.lit(None).cast(t).alias(c) for c, t in [("net_gbitps", "double"), ("net_peak_gbitps", "double"),
                                                    ("storage_gb", "long")]],
        F.lit(0).cast("long").alias("storage_count"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("storage_is_ssd", "boolean"), ("storage_is_nvme", "boolean"), ("ebs_iops", "long"),
            ("ebs_gbitps", "double"), ("ebs_peak_iops", "long"), ("ebs_peak_gbitps", "double")]],
        F.lit(0).cast("long").alias("accelerators"), F.lit(None).cast("string").alias("accelerator_model"),
        F.lit(None).cast("double").alias("accelerator_gib"))
    source = (F.when(F.col("api").isNotNull(), F.lit("api")).when(F.col("old").isNotNull(), F.lit("retired"))
              .otherwise(F.lit("price_list")))
    hw = F.when(F.col("api").isNotNull(), F.col("api")).when(F.col("old").isNotNull(), F.col("old")) \
        .otherwise(listed)
    out = joined.select(*PRICE_COLUMNS, source.alias("hardware_source"), hw.alias("hw"))
    # Memory prefers the price-list text over the API figure, except for snapshot rows.
    ram = F.when(F.col("hardware_source") == "api", F.coalesce(text_ram_of("memory_text"), F.col("hw.ram_gib"))) \
        .otherwise(F.col("hw.ram_gib"))
    keep = [c for c in PRICE_COLUMNS if c not in HARDWARE]
    return out.select(*keep, "hardware_source",
                      *[(ram if c == "ram_gib" else F.col(f"hw.{c}")).alias(c) for c in HARDWARE])


def text_ram_of(column: str) -> Column:
    return _memory_from_text(F.col(column))


def retired_spec_fallback(prices: DataFrame, specs: DataFrame, retired: DataFrame) -> DataFrame:
    return hardware_records(prices, specs, retired).select(*TYPE_KEY, "hardware_source", *HARDWARE)


def hardware_coverage(records: DataFrame) -> DataFrame:
    """Per scope, how many priced types have their hardware from each source, and which ones not from the API."""
    source = F.col("hardware_source")
    count = lambda name: F.count_if(source == name).alias(name)
    types = lambda name: F.array_sort(F.collect_set(F.when(source == name, F.col("instance_type")))).alias(f"{name}_types")
    return records.groupBy(*SCOPE).agg(
        F.count("*").alias("priced"), *map(count, ["api", "retired", "price_list"]), *map(types, ["retired", "price_list"]))


def reserved_savings(products: DataFrame, terms: DataFrame) -> DataFrame:
    """What each reserved offer costs per hour, spread over its years, and saves against the on-demand price.

    An offer's hourly and upfront parts are separate rows of the price list. They are put together in one grouped
    pass, which also finds the on-demand price of the SKU; each part is that of its last row with a price. Offers
    without a price, a length in years or an on-demand price are left out.
    """
    sku = [*SCOPE, "sku"]
    usd = F.trim("price_per_unit.USD").try_cast("double")
    priced = F.col("price_per_unit.USD").isNotNull()
    reserved, on_demand = F.col("term_type") == "Reserved", F.col("term_type") == "OnDemand"
    rows = terms.where((on_demand & priced) | (reserved & F.col("offer_term_code").isNotNull())).select(
        *sku, "file_pos", "unit", usd.alias("usd"), priced.alias("priced"), reserved.alias("reserved"),
        # all on-demand rows of a SKU are one group, whatever their offer
        F.when(reserved, F.col("offer_term_code")).alias("offer_term_code"),
        F.regexp_extract("description", "([0-9]+) year term", 1).try_cast("long").alias("years"))
    last = lambda value, rule: F.max_by(value, F.when(rule, F.col("file_pos")))
    offers = rows.groupBy(*sku, "reserved", "offer_term_code").agg(
        last("usd", F.col("priced")).alias("usd"), last("usd", F.col("priced") & (F.col("unit") == "Hrs")).alias("hourly"),
        last("usd", F.col("priced") & (F.col("unit") == "Quantity")).alias("upfront"),
        last("years", F.col("years").isNotNull()).alias("years"))
    # a SKU has a dozen offers or so
    on_demand_hour = F.max(F.when(~F.col("reserved"), F.col("usd"))).over(Window.partitionBy(*sku))
    offers = offers.withColumn("on_demand_hour", on_demand_hour).where(
        F.col("reserved") & F.coalesce("hourly", "upfront").isNotNull() & (F.col("years") > 0)
        & F.col("on_demand_hour").isNotNull())
    hour = F.coalesce("hourly", F.lit(0.0)) + F.coalesce("upfront", F.lit(0.0)) / (HOURS_PER_YEAR * F.col("years"))
    described = last_per_key(products.select(*sku, "file_pos", "instance_type", "operating_system"), sku, ["file_pos"])
    return offers.withColumn("reserved_hour", hour).join(described, sku, "left").select(
        *sku, "offer_term_code", "instance_type", "operating_system", "years", "on_demand_hour", "reserved_hour",
        (1 - F.try_divide(F.col("reserved_hour"), F.nullif(F.col("on_demand_hour"), F.lit(0.0)))).alias("saving"))


def aws_catalog(products: DataFrame, terms: DataFrame, specs: DataFrame, pages: DataFrame, doc_pages: DataFrame,
                retired: DataFrame, hardware: DataFrame | None = None) -> DataFrame:
    """One catalog row per priced instance type and scope. ``hardware`` takes ``hardware_records`` that exist already."""
    hw = hardware or hardware_records(on_demand_prices(products, terms), specs, retired)
    years = release_years(pages)
    iops = storage_iops(doc_pages).withColumnRenamed("instance", "instance_type")
    rows = hw.join(years, ["snapshot_date", "instance_type"], "left").join(
        iops, ["snapshot_date", "instance_type"], "left")
    itype = F.col("instance_type")
    out = rows.select(
        "region_code", "snapshot_date", itype.alias("instance"), _family(itype).alias("family"), "category",
        "price_hour", "ram_gib", "vcpus", burst_baseline_column(itype, F.col("vcpus")).alias("vcpus_base"),
        "cores", F.col("physical_processor").alias("processor_model"), *HARDWARE[2:3], *HARDWARE[4:],
        "is_current", F.col("read_iops").alias("storage_read_iops"), F.col("write_iops").alias("storage_write_iops"),
        "release_year")
    return to_catalog(out, "aws", region="region_code")


# The on-demand price rules in plain SQL over the two price-list tables, for cross-checking the DataFrame plan.
ON_DEMAND_PRICES_SQL = """
WITH last_pos AS (
  SELECT region_code, snapshot_date, sku, max(file_pos) AS file_pos FROM price_products
  GROUP BY region_code, snapshot_date, sku),
qual AS (
  SELECT p.* FROM price_products p JOIN last_pos l USING (region_code, snapshot_date, sku, file_pos)
  WHERE product_family IN ('Compute Instance', 'Compute Instance (bare metal)') AND instance_type IS NOT NULL
    AND operating_system = 'Linux' AND tenancy = 'Shared' AND license_model = 'No License required'
    AND pre_installed_sw = 'NA' AND capacity_status = 'Used' AND market_option = 'OnDemand'),
usd AS (
  SELECT region_code, snapshot_date, sku, arg_max(price_per_unit.USD, file_pos) AS usd FROM price_terms
  WHERE term_type = 'OnDemand' AND price_per_unit.USD IS NOT NULL
  GROUP BY region_code, snapshot_date, sku),
priced AS (
  SELECT q.*, TRY_CAST(trim(u.usd) AS DOUBLE) AS price_hour
  FROM qual q JOIN usd u ON q.region_code = u.region_code AND q.snapshot_date = u.snapshot_date AND q.sku = u.sku)
SELECT region_code, snapshot_date, instance_type, sku, price_hour, TRY_CAST(trim(vcpu) AS BIGINT) AS vcpus,
       memory AS memory_text, physical_processor, instance_family AS category,
       current_generation = 'Yes' AS is_current
FROM priced WHERE price_hour IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region_code, snapshot_date, instance_type ORDER BY file_pos DESC) = 1
"""


# The type-spec rules in plain SQL over the type listing table, for cross-checking the DataFrame plans.
_LATEST_SPECS_SQL = """
latest AS (
  SELECT * FROM type_specs
  QUALIFY row_number() OVER (PARTITION BY region_code, snapshot_date, instance_type ORDER BY page_no DESC, pos DESC) = 1)
"""

NETWORK_SQL = f"""
WITH {_LATEST_SPECS_SQL},
cards AS (
  SELECT region_code, snapshot_date, instance_type, unnest(network_info.cards) AS c FROM latest),
contrib AS (
  SELECT region_code, snapshot_date, instance_type,
         CASE WHEN c.baseline_gbps IS NOT NULL THEN c.baseline_gbps
              WHEN regexp_full_match(split_part(c.performance, ' ', 1), '[0-9]+')
              THEN CAST(split_part(c.performance, ' ', 1) AS DOUBLE) END AS b,
         CASE WHEN c.baseline_gbps IS NOT NULL THEN c.peak_gbps
              WHEN regexp_full_match(split_part(c.performance, ' ', 1), '[0-9]+')
              THEN CAST(split_part(c.performance, ' ', 1) AS DOUBLE) END AS p
  FROM cards),
sums AS (
  SELECT region_code, snapshot_date, instance_type, sum(b) AS b, sum(p) AS p
  FROM contrib GROUP BY region_code, snapshot_date, instance_type),
capped AS (
  SELECT l.region_code, l.snapshot_date, l.instance_type, s.b, s.p,
         CASE WHEN regexp_full_match(split_part(l.network_info.network_performance, ' ', 1), '[0-9]+')
              THEN CAST(split_part(l.network_info.network_performance, ' ', 1) AS DOUBLE) END AS cap
  FROM latest l LEFT JOIN sums s ON l.region_code = s.region_code AND l.snapshot_date = s.snapshot_date
                                 AND l.instance_type = s.instance_type)
SELECT region_code, snapshot_date, instance_type,
       CASE WHEN cap IS NULL OR b IS NULL THEN b ELSE least(b, cap) END AS net_gbitps,
       CASE WHEN cap IS NULL OR p IS NULL THEN p ELSE least(p, cap) END AS net_peak_gbitps
FROM capped
"""

ACCELERATORS_SQL = f"""
WITH {_LATEST_SPECS_SQL},
chosen AS (
  SELECT region_code, snapshot_date, instance_type,
         CASE WHEN len(gpu_info.devices) > 0 THEN 1 WHEN len(neuron_info.devices) > 0 THEN 2
              WHEN len(fpga_info.devices) > 0 THEN 3 WHEN len(media_info.devices) > 0 THEN 4 END AS k,
         gpu_info, neuron_info, fpga_info, media_info
  FROM latest)
SELECT region_code, snapshot_date, instance_type,
       CASE WHEN k IS NULL THEN 0 ELSE greatest(coalesce(CASE k WHEN 1 THEN gpu_info.devices[1].count
            WHEN 2 THEN neuron_info.devices[1].count WHEN 3 THEN fpga_info.devices[1].count
            ELSE media_info.devices[1].count END, 0), 1) END AS accelerators,
       CASE k WHEN 1 THEN gpu_info.devices[1].manufacturer || ' ' || gpu_info.devices[1].name
              WHEN 2 THEN neuron_info.devices[1].name
              WHEN 3 THEN fpga_info.devices[1].manufacturer || ' ' || fpga_info.devices[1].name
              WHEN 4 THEN media_info.devices[1].manufacturer || ' ' || media_info.devices[1].name END
         AS accelerator_model,
       CASE k WHEN 1 THEN gpu_info.total_memory_mib WHEN 2 THEN neuron_info.total_memory_mib
              WHEN 3 THEN fpga_info.total_memory_mib WHEN 4 THEN media_info.total_memory_mib END / 1024.0
         AS accelerator_gib
FROM chosen
"""

EBS_LIMITS_SQL = f"""
WITH {_LATEST_SPECS_SQL}
SELECT region_code, snapshot_date, instance_type, nullif(ebs_info.baseline_iops, 0) AS ebs_iops,
       nullif(ebs_info.baseline_mbps, 0) / 1000.0 AS ebs_gbitps, nullif(ebs_info.maximum_iops, 0) AS ebs_peak_iops,
       nullif(ebs_info.maximum_mbps, 0) / 1000.0 AS ebs_peak_gbitps
FROM latest
"""

LOCAL_STORAGE_SQL = f"""
WITH {_LATEST_SPECS_SQL},
flagged AS (
  SELECT *, coalesce(instance_storage_supported, false)
            AND coalesce(len(instance_storage_info.disks) > 0, false) AS has FROM latest)
SELECT region_code, snapshot_date, instance_type,
       CASE WHEN has THEN instance_storage_info.disks[1].size_gb * instance_storage_info.disks[1].count
            ELSE 0 END AS storage_gb,
       CASE WHEN has THEN instance_storage_info.disks[1].count ELSE 0 END AS storage_count,
       CASE WHEN has THEN instance_storage_info.disks[1].type = 'ssd' END AS storage_is_ssd,
       CASE WHEN has THEN instance_storage_info.nvme_support IN ('supported', 'required') END AS storage_is_nvme
FROM flagged
"""

BURST_BASELINE_SQL = f"""
WITH {_LATEST_SPECS_SQL},
credits(key, per_hour) AS (VALUES {", ".join(f"('{k}', {v})" for k, v in BURST_CREDITS.items())}),
shaped AS (
  SELECT region_code, snapshot_date, instance_type, split_part(instance_type, '.', 1) AS family,
         vcpu_info.default_vcpus AS vcpus,
         CASE WHEN contains(instance_type, '.') THEN substr(instance_type, strpos(instance_type, '.') + 1)
              ELSE '' END AS size
  FROM latest)
SELECT s.region_code, s.snapshot_date, s.instance_type, s.family, s.vcpus,
       CASE WHEN coalesce(split_part(s.family, '-', 2) = 'flex', false) THEN 0.4 * s.vcpus
            WHEN c.per_hour IS NOT NULL THEN c.per_hour / 60.0 ELSE CAST(s.vcpus AS DOUBLE) END AS vcpus_base
FROM shaped s LEFT JOIN credits c ON c.key = s.family || '.' || s.size
"""

RELEASE_YEARS_SQL = f"""
WITH pages AS (
  SELECT page_id, snapshot_date, fetched_at, CAST(body AS JSON) AS j
  FROM feed_pages WHERE provider = 'aws' AND feed = 'release_timeline' AND json_valid(body)
    AND json_type(json_extract(body, '$.instances')) = 'ARRAY'),
entries AS (
  SELECT p.page_id, p.snapshot_date, p.fetched_at, r.i AS entry_pos,
         json_extract(p.j, '$.instances[' || r.i || ']') AS e
  FROM pages p, range(CAST(json_array_length(json_extract(p.j, '$.instances')) AS BIGINT)) r(i)),
months(name, m) AS (VALUES {", ".join(f"('{name}', {i + 1})" for i, name in enumerate(MONTHS))}),
dated AS (
  SELECT e.*, json_extract_string(e.e, '$.instance_type') AS instance_type, months.m,
         TRY_CAST(json_extract_string(e.e, '$.release_year') AS DOUBLE) AS y
  FROM entries e JOIN months ON months.name = json_extract_string(e.e, '$.release_month'))
SELECT snapshot_date, instance_type, round(y + (m - 1) / 12.0, 2) AS release_year
FROM dated WHERE instance_type IS NOT NULL AND y IS NOT NULL AND y = floor(y)
QUALIFY row_number() OVER (PARTITION BY snapshot_date, instance_type
                           ORDER BY fetched_at DESC, page_id DESC, entry_pos DESC) = 1
"""

MEMORY_AND_ARCH_SQL = f"""
WITH prices AS ({ON_DEMAND_PRICES_SQL}),
{_LATEST_SPECS_SQL}
SELECT p.region_code, p.snapshot_date, p.instance_type,
       coalesce(TRY_CAST(replace(split_part(p.memory_text, ' ', 1), ',', '') AS DOUBLE), l.memory_mib / 1024.0)
         AS ram_gib,
       CASE WHEN l.instance_type IS NOT NULL THEN l.supported_architectures[-1]
            WHEN coalesce(contains(p.physical_processor, 'Graviton'), false) THEN 'arm64' ELSE 'x86_64' END AS arch,
       l.instance_type IS NOT NULL AS has_specs
FROM prices p LEFT JOIN latest l
  ON p.region_code = l.region_code AND p.snapshot_date = l.snapshot_date AND p.instance_type = l.instance_type
"""
