"""Oracle Cloud: curated shapes priced with the pay-as-you-go rates of the landed price list.

Rates come per part number. Every curated shape names the part numbers of its
OCPU, memory, NVMe or GPU rate; a shape whose part has no rate stops the build,
since a silently unpriced shape would distort every comparison. Flexible shapes
are listed at several OCPU counts and memory points (explode, no self-join).

Shape tables may carry a ``snapshot_date`` column; they are then joined to the
rates of that snapshot only, which lets a caller use different curated tables
per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up
from ..session import write_report
from ..sources.feeds import as_number, feed_records, parsed_pages
from .common import PRICE_DIGITS, last_per_key, to_catalog
from .oracle_shapes import FLEX_SIZES, MEM_TIERS, MICRO_FAMILIES

PAYG = "PAY_AS_YOU_GO"

# (table, part column, role) of every rate a shape needs.
RATE_PARTS = [
    ("flex", "ocpu_part", "ocpu"), ("flex", "mem_part", "memory"),
    ("fixed", "ocpu_part", "ocpu"),
    ("metal", "ocpu_part", "ocpu"), ("metal", "mem_part", "memory"),
    ("dense", "ocpu_part", "ocpu"), ("dense", "mem_part", "memory"), ("dense", "nvme_part", "nvme"),
    ("gpu", "gpu_part", "gpu"),
]
SHAPE_NAME = {"flex": "shape", "fixed": "instance", "metal": "instance", "dense": "shape", "gpu": "instance"}


def oracle_rates(pages: DataFrame) -> DataFrame:
    """Per (snapshot_date, part_number): the last pay-as-you-go USD value of the latest listing."""
    recs = feed_records(pages, "oracle").where(F.col("e.partNumber").isNotNull())
    locs = recs.select("snapshot_date", "fetched_at", "page_id", "entry_pos",
                       F.col("e.partNumber").alias("part_number"),
                       F.posexplode("e.currencyCodeLocalizations").alias("loc_pos", "l"))
    usd = locs.where(F.col("l.currencyCode") == "USD")
    values = F.transform(
        F.filter(F.col("l.prices"), lambda p: (p["model"] == PAYG) & as_number(p["value"]).isNotNull()),
        lambda p: as_number(p["value"]))
    rated = usd.select("snapshot_date", "fetched_at", "page_id", "entry_pos", "loc_pos", "part_number",
                       F.try_element_at(values, F.lit(-1)).alias("rate")).where(F.col("rate").isNotNull())
    last = last_per_key(rated, ["snapshot_date", "part_number"], ["fetched_at", "page_id", "entry_pos", "loc_pos"])
    return last.select("snapshot_date", "part_number", "rate")


def oracle_scopes(pages: DataFrame) -> DataFrame:
    """(region, snapshot_date) of every Oracle price-list page that parses."""
    docs = parsed_pages(pages, "oracle").where(F.col("doc.items").isNotNull())
    return docs.select("region", "snapshot_date").distinct()


def _needed_parts(shapes: dict[str, DataFrame]) -> DataFrame:
    """(snapshot_date or NULL, shape, role, part_number) of every rate the shapes use."""
    parts = None
    for table, column, role in RATE_PARTS:
        df = shapes[table]
        snap = F.col("snapshot_date") if "snapshot_date" in df.columns else F.lit(None).cast("date")
        rows = df.select(snap.alias("snapshot_date"), F.col(SHAPE_NAME[table]).alias("shape"),
                         F.lit(role).alias("role"), F.col(column).alias("part_number"))
        parts = rows if parts is None else parts.unionByName(rows)
    return parts.distinct()


def missing_rates(shapes: dict[str, DataFrame], rates: DataFrame, scopes: DataFrame) -> DataFrame:
    """Needed rates that some scope lacks: (snapshot_date, shape, role, part_number, scopes_priced, scopes).

    A shape row with a snapshot_date needs its part in that snapshot
    (snapshot_date is then set). A shape without one needs its part in every
    scope: the scopes pricing it are counted and compared with the number of
    scopes, so no pairing of every scope with every part is built.
    """
    needed = _needed_parts(shapes)
    snaps = scopes.select("snapshot_date").distinct()
    in_scope = rates.join(snaps, "snapshot_date", "left_semi").select("snapshot_date", "part_number")
    total = snaps.select(F.count(F.lit(1))).scalar()

    dated = needed.where(F.col("snapshot_date").isNotNull()).join(snaps, "snapshot_date", "left_semi")
    dated_missing = dated.join(in_scope, ["snapshot_date", "part_number"], "left_anti").select(
        "snapshot_date", "shape", "role", "part_number", F.lit(0).cast("long").alias("scopes_priced"),
        F.lit(1).cast("long").alias("scopes"))

    undated = needed.where(F.col("snapshot_date").isNull()).drop("snapshot_date")
    counted = (undated.join(in_scope, "part_number", "left")
               .groupBy("shape", "role", "part_number")
               .agg(F.count("snapshot_date").alias("scopes_priced")))
    undated_missing = counted.where(F.col("scopes_priced") < total).select(
        F.lit(None).cast("date").alias("snapshot_date"), "shape", "role", "part_number", "scopes_priced",
        total.cast("long").alias("scopes"))
    return dated_missing.unionByName(undated_missing)


def require_rates(shapes: dict[str, DataFrame], rates: DataFrame, scopes: DataFrame) -> None:
    """Stop the build when any curated shape lacks a rate.

    The message names a few of the missing rates and the path of a table with all of them.
    """
    bad, path, count = write_report(missing_rates(shapes, rates, scopes), "oracle-missing-rates")
    if count:
        listed = ", ".join(f"{r.shape} {r.role} part {r.part_number} (priced in {r.scopes_priced} of "
                           f"{r.scopes} scopes)" for r in bad.limit(10).collect())
        raise ValueError(f"Oracle price list lacks rates for {count} parts of shapes, all listed in {path}, such as: {listed}")


def _priced(df: DataFrame, rates: DataFrame, scopes: DataFrame, parts: dict[str, str]) -> DataFrame:
    """Join each rate a shape row needs (part column -> rate column) within one snapshot, then its scopes.

    Inner joins: a shape without a rate drops out here; ``require_rates``
    reports it first when the build is strict.
    """
    dated = "snapshot_date" in df.columns
    out = df
    for i, (part_col, rate_col) in enumerate(parts.items()):
        r = rates.select(F.col("snapshot_date").alias(f"_s{i}"), F.col("part_number").alias(f"_p{i}"),
                         F.col("rate").alias(rate_col))
        cond = F.col(part_col) == F.col(f"_p{i}")
        if dated or i > 0:
            cond = cond & (F.col("snapshot_date") == F.col(f"_s{i}"))
        out = out.join(r, cond)
        if not dated and i == 0:
            out = out.withColumn("snapshot_date", F.col("_s0"))
        out = out.drop(f"_s{i}", f"_p{i}")
    return out.join(scopes, "snapshot_date")


def _flex_rows(flex: DataFrame, rates: DataFrame, scopes: DataFrame) -> DataFrame:
    priced = _priced(flex, rates, scopes, {"ocpu_part": "orate", "mem_part": "mrate"})
    below = F.filter(F.array(*[F.lit(n) for n in FLEX_SIZES]), lambda n: n < F.col("max_ocpu"))
    sizes = priced.withColumn("ocpu", F.explode(F.array_union(below, F.array(F.col("max_ocpu")))))
    # RAM at each memory point, rounded half to even and capped; equal points collapse.
    rams = F.array_distinct(F.transform(
        F.array(*[F.lit(t) for t in MEM_TIERS]),
        lambda t: F.least(F.bround(F.col("ocpu") * F.col("mem_per_ocpu") * t, 0), F.col("mem_max")).cast("int")))
    rows = sizes.withColumn("ram", F.explode(rams))
    return rows.select(
        "region", "snapshot_date",
        F.concat_ws("", F.col("shape"), F.lit("."), F.col("ocpu").cast("string"), F.lit("-"),
                    F.col("ram").cast("string")).alias("instance"),
        F.col("shape").alias("family"), "category",
        round_half_up(F.col("ocpu") * F.col("orate") + F.col("ram") * F.col("mrate"), PRICE_DIGITS)
        .alias("price_hour"),
        F.col("ram").cast("double").alias("ram_gib"),
        (F.col("ocpu") * F.col("vcpu_per_ocpu")).cast("long").alias("vcpus"),
        (F.col("ocpu") * F.col("cores_per_ocpu")).cast("long").alias("cores"),
        F.col("cpu").alias("processor_model"), "arch",
        F.least(F.col("ocpu") * F.col("net_per_ocpu"), F.col("net_cap")).alias("net_gbitps"),
        "is_current", F.col("year").alias("release_year"))


def _fixed_rows(fixed: DataFrame, rates: DataFrame, scopes: DataFrame) -> DataFrame:
    priced = _priced(fixed, rates, scopes, {"ocpu_part": "orate"})
    return priced.select(
        "region", "snapshot_date", "instance", "family", "category",
        round_half_up(F.col("ocpus") * F.col("orate"), PRICE_DIGITS).alias("price_hour"),
        "ram_gib", "vcpus", "cores", F.col("cpu").alias("processor_model"), "arch",
        F.nullif(F.col("net_gbps"), F.lit(0.0)).alias("net_gbitps"), "is_current",
        F.col("year").alias("release_year"))


def _metal_rows(metal: DataFrame, rates: DataFrame, scopes: DataFrame) -> DataFrame:
    priced = _priced(metal, rates, scopes, {"ocpu_part": "orate", "mem_part": "mrate"})
    disk = F.col("storage_gb").isNotNull() & (F.col("storage_gb") != 0)
    return priced.select(
        "region", "snapshot_date", "instance", "family", F.lit("Bare metal").alias("category"),
        round_half_up(F.col("ocpus") * F.col("orate") + F.col("ram_gib") * F.col("mrate"), PRICE_DIGITS)
        .alias("price_hour"),
        "ram_gib", "vcpus", "cores", F.col("cpu").alias("processor_model"), "arch",
        F.nullif(F.col("net_gbps"), F.lit(0.0)).alias("net_gbitps"),
        "storage_gb", "storage_count", F.when(disk, F.lit(True)).alias("storage_is_ssd"),
        F.when(disk, F.lit(True)).alias("storage_is_nvme"), "is_current", F.col("year").alias("release_year"))


def _dense_rows(dense: DataFrame, rates: DataFrame, scopes: DataFrame) -> DataFrame:
    priced = _priced(dense, rates, scopes, {"ocpu_part": "orate", "mem_part": "mrate", "nvme_part": "nrate"})
    rows = priced.withColumn("c", F.explode("configs"))
    c = lambda f: F.col(f"c.{f}")
    price = c("ocpu") * F.col("orate") + c("ram_gib") * F.col("mrate") + c("nvme_gb") / 1000.0 * F.col("nrate")
    return rows.select(
        "region", "snapshot_date",
        F.concat_ws(".", F.col("shape"), c("ocpu").cast("string")).alias("instance"),
        F.col("shape").alias("family"), "category", round_half_up(price, PRICE_DIGITS).alias("price_hour"),
        c("ram_gib").alias("ram_gib"), (c("ocpu") * F.col("vcpu_per_ocpu")).cast("long").alias("vcpus"),
        (c("ocpu") * F.col("cores_per_ocpu")).cast("long").alias("cores"),
        F.col("cpu").alias("processor_model"), "arch", c("net_gbps").alias("net_gbitps"),
        c("nvme_gb").alias("storage_gb"), c("drives").alias("storage_count"),
        F.lit(True).alias("storage_is_ssd"), F.lit(True).alias("storage_is_nvme"),
        c("read_iops").alias("storage_read_iops"), c("write_iops").alias("storage_write_iops"),
        "is_current", F.col("year").alias("release_year"))


def _gpu_rows(gpu: DataFrame, rates: DataFrame, scopes: DataFrame) -> DataFrame:
    priced = _priced(gpu, rates, scopes, {"gpu_part": "grate"})
    disk = F.col("storage_gb").isNotNull() & (F.col("storage_gb") != 0)
    return priced.select(
        "region", "snapshot_date", "instance", "family", F.lit("GPU").alias("category"),
        round_half_up(F.col("gpus") * F.col("grate"), PRICE_DIGITS).alias("price_hour"),
        "ram_gib", "vcpus", "cores", F.col("cpu").alias("processor_model"), "arch",
        F.nullif(F.col("net_gbps"), F.lit(0.0)).alias("net_gbitps"),
        "storage_gb", "storage_count", F.when(disk, F.lit(True)).alias("storage_is_ssd"),
        F.when(disk, F.lit(True)).alias("storage_is_nvme"),
        F.col("gpus").alias("accelerators"), F.col("gpu_model").alias("accelerator_model"),
        F.when(F.col("gpu_gib") > 0, F.col("gpus") * F.col("gpu_gib")).alias("accelerator_gib"),
        "is_current", F.col("year").alias("release_year"))


def flex_expansion(shapes: dict[str, DataFrame], rates: DataFrame, scopes: DataFrame) -> DataFrame:
    """Flexible shapes listed at each OCPU count and memory point, with their prices."""
    return _flex_rows(shapes["flex"], rates, scopes)


def oracle_catalog(shapes: dict[str, DataFrame], rates: DataFrame, scopes: DataFrame,
                   strict: bool = True) -> DataFrame:
    """Catalog rows of all five shape kinds per scope; the micro family is flagged shared."""
    if strict:
        require_rates(shapes, rates, scopes)
    parts = [_flex_rows(shapes["flex"], rates, scopes), _fixed_rows(shapes["fixed"], rates, scopes),
             _metal_rows(shapes["metal"], rates, scopes), _dense_rows(shapes["dense"], rates, scopes),
             _gpu_rows(shapes["gpu"], rates, scopes)]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    rows = (rows.withColumn("vcpus_base", F.col("vcpus").cast("double"))
            .withColumn("net_peak_gbitps", F.col("net_gbitps"))
            .withColumn("accelerators", F.coalesce(F.col("accelerators"), F.lit(0).cast("long"))))
    return to_catalog(rows, "oracle", shared=F.col("family").isin(*MICRO_FAMILIES))


# The rate rules in plain SQL with JSON functions over the feed page table, for cross-checking the DataFrame plan.
ORACLE_RATES_SQL = r"""
WITH pages AS (
  SELECT page_id, snapshot_date, fetched_at, CAST(body AS JSON) AS j
  FROM feed_pages WHERE provider = 'oracle' AND json_valid(body)
    AND json_type(json_extract(body, '$.items')) = 'ARRAY'),
items AS (
  SELECT p.page_id, p.snapshot_date, p.fetched_at, r.i AS entry_pos, json_extract(p.j, '$.items[' || r.i || ']') AS it
  FROM pages p, range(CAST(json_array_length(json_extract(p.j, '$.items')) AS BIGINT)) r(i)),
locs AS (
  SELECT items.*, k.i AS loc_pos, json_extract(it, '$.currencyCodeLocalizations[' || k.i || ']') AS l
  FROM items, range(CAST(coalesce(json_array_length(json_extract(it, '$.currencyCodeLocalizations')), 0)
                         AS BIGINT)) k(i)
  WHERE json_type(json_extract(it, '$.currencyCodeLocalizations')) = 'ARRAY'
    AND json_extract_string(it, '$.partNumber') IS NOT NULL),
vals AS (
  SELECT page_id, snapshot_date, fetched_at, entry_pos, loc_pos, json_extract_string(it, '$.partNumber') AS part_number,
         m.i AS price_pos, json_extract_string(l, '$.prices[' || m.i || '].model') AS model,
         TRY_CAST(json_extract_string(l, '$.prices[' || m.i || '].value') AS DOUBLE) AS v
  FROM locs, range(CAST(coalesce(json_array_length(json_extract(l, '$.prices')), 0) AS BIGINT)) m(i)
  WHERE json_extract_string(l, '$.currencyCode') = 'USD' AND json_type(json_extract(l, '$.prices')) = 'ARRAY'),
entry_rates AS (
  SELECT page_id, snapshot_date, fetched_at, entry_pos, loc_pos, part_number, arg_max(v, price_pos) AS rate
  FROM vals WHERE model = 'PAY_AS_YOU_GO' AND v IS NOT NULL
  GROUP BY page_id, snapshot_date, fetched_at, entry_pos, loc_pos, part_number)
SELECT snapshot_date, part_number, rate FROM entry_rates
QUALIFY row_number() OVER (PARTITION BY snapshot_date, part_number
                           ORDER BY fetched_at DESC, page_id DESC, entry_pos DESC, loc_pos DESC) = 1
"""
