"""Reading a raw bulk price-list file into the flattened product and term tables.

A bulk price list is one JSON object per file: products keyed by SKU and terms
keyed by term type, SKU, offer and price dimension. The file is read with an
explicit map schema (so SKUs never become columns), and each map level is
exploded with its position, which keeps the file order that "last wins" rules
need. The output has the layout of the flattened ``price_products`` and
``price_terms`` tables that ``providers.aws.on_demand_prices`` reads. Each file
is parsed by one task; many files (regions, snapshots) parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Price-list product attribute -> flattened column.
PRODUCT_ATTRIBUTES = [
    ("instanceType", "instance_type"), ("instanceFamily", "instance_family"),
    ("operatingSystem", "operating_system"), ("tenancy", "tenancy"), ("licenseModel", "license_model"),
    ("preInstalledSw", "pre_installed_sw"), ("capacitystatus", "capacity_status"),
    ("marketoption", "market_option"), ("currentGeneration", "current_generation"), ("vcpu", "vcpu"),
    ("memory", "memory"), ("physicalProcessor", "physical_processor"),
    ("networkPerformance", "network_performance"), ("storage", "storage"), ("location", "location"),
    ("usagetype", "usage_type"), ("operation", "operation"), ("processorFeatures", "processor_features"),
    ("clockSpeed", "clock_speed"), ("normalizationSizeFactor", "normalization_size_factor"),
    ("enhancedNetworkingSupported", "enhanced_networking"),
]

_DIMENSION = ("struct<rateCode:string, description:string, unit:string, beginRange:string, endRange:string, "
              "pricePerUnit:struct<USD:string, CNY:string>>")
_TERM = f"struct<offerTermCode:string, sku:string, effectiveDate:string, priceDimensions:map<string, {_DIMENSION}>>"
PRICE_LIST_SCHEMA = (
    "products map<string, struct<sku:string, productFamily:string, attributes:map<string, string>>>, "
    f"terms map<string, map<string, map<string, {_TERM}>>>"
)


def read_price_list(spark: SparkSession, path: str, region_code: str, snapshot_date: str) -> tuple[DataFrame, DataFrame]:
    """(products, terms) of the price-list file(s) at ``path`` for one region and snapshot."""
    raw = spark.read.schema(PRICE_LIST_SCHEMA).option("multiLine", True).json(path).select(
        F.input_file_name().alias("_file"), "products", "terms")
    scope = [F.lit(region_code).alias("region_code"), F.lit(snapshot_date).cast("date").alias("snapshot_date")]

    products = raw.select("_file", F.posexplode("products").alias("file_pos", "sku_key", "p")).select(
        F.coalesce(F.col("p.sku"), F.col("sku_key")).alias("sku"), *scope, F.col("file_pos").cast("long"),
        F.col("p.productFamily").alias("product_family"),
        *[F.col("p.attributes").getItem(k).alias(c) for k, c in PRODUCT_ATTRIBUTES])

    by_type = raw.select("_file", F.posexplode("terms").alias("type_pos", "term_type", "skus"))
    by_sku = by_type.select("_file", "type_pos", "term_type", F.posexplode("skus").alias("sku_pos", "sku", "offers"))
    by_offer = by_sku.select("_file", "type_pos", "term_type", "sku_pos", "sku",
                             F.posexplode("offers").alias("offer_pos", "offer_key", "t"))
    dims = by_offer.select("_file", "type_pos", "term_type", "sku_pos", "sku", "offer_pos", "t",
                           F.posexplode("t.priceDimensions").alias("dim_pos", "dim_key", "d"))
    # Positions in the terms section: the order of (term type, SKU, offer, dimension) within each file.
    order = Window.partitionBy("_file").orderBy("type_pos", "sku_pos", "offer_pos", "dim_pos")
    terms = dims.select(
        "sku", *scope, (F.row_number().over(order) - 1).cast("long").alias("file_pos"), "term_type",
        F.col("t.offerTermCode").alias("offer_term_code"), F.col("d.rateCode").alias("rate_code"),
        F.col("d.unit").alias("unit"), F.col("d.beginRange").alias("begin_range"),
        F.col("d.endRange").alias("end_range"), F.col("d.description").alias("description"),
        F.col("t.effectiveDate").alias("effective_date"), F.col("d.pricePerUnit").alias("price_per_unit"))
    return products, terms
