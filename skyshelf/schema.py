"""Column lists and types of the stored instance catalog."""

from __future__ import annotations

from pyspark.sql import types as T

SCOPE = ["cloud", "region", "snapshot_date"]

# The 27 catalog columns, in stored order, with their Spark types.
CATALOG_FIELDS = [
    ("instance", T.StringType()),
    ("family", T.StringType()),
    ("category", T.StringType()),
    ("price_hour", T.DoubleType()),
    ("ram_gib", T.DoubleType()),
    ("vcpus", T.LongType()),
    ("vcpus_base", T.DoubleType()),
    ("cores", T.LongType()),
    ("processor_model", T.StringType()),
    ("arch", T.StringType()),
    ("net_gbitps", T.DoubleType()),
    ("net_peak_gbitps", T.DoubleType()),
    ("storage_gb", T.LongType()),
    ("storage_count", T.LongType()),
    ("storage_is_ssd", T.BooleanType()),
    ("storage_is_nvme", T.BooleanType()),
    ("ebs_iops", T.LongType()),
    ("ebs_gbitps", T.DoubleType()),
    ("ebs_peak_iops", T.LongType()),
    ("ebs_peak_gbitps", T.DoubleType()),
    ("accelerators", T.LongType()),
    ("accelerator_model", T.StringType()),
    ("accelerator_gib", T.DoubleType()),
    ("is_current", T.BooleanType()),
    ("storage_read_iops", T.LongType()),
    ("storage_write_iops", T.LongType()),
    ("release_year", T.DoubleType()),
]
CATALOG_COLUMNS = [name for name, _ in CATALOG_FIELDS]
CATALOG_TYPES = dict(CATALOG_FIELDS)

# The 22-column comparable slice, in view order.
SLICE_COLUMNS = [
    "instance", "family", "category", "price_hour", "release_year", "ram_gib",
    "vcpus", "cores", "processor_model", "arch", "net_gbitps", "net_peak_gbitps",
    "storage_gb", "storage_count", "storage_read_iops", "storage_write_iops",
    "storage_is_ssd", "storage_is_nvme", "ebs_iops", "ebs_gbitps",
    "ebs_peak_iops", "ebs_peak_gbitps",
]

# Stored table: scope, the 27 columns, then the shared-family flag.
STORED_COLUMNS = SCOPE + CATALOG_COLUMNS + ["is_shared_family"]

CATALOG_SCHEMA = T.StructType(
    [T.StructField("cloud", T.StringType()),
     T.StructField("region", T.StringType()),
     T.StructField("snapshot_date", T.DateType())]
    + [T.StructField(n, t) for n, t in CATALOG_FIELDS]
    + [T.StructField("is_shared_family", T.BooleanType())]
)

CLOUDS = ["aws", "gcp", "azure", "stackit", "ovh", "oracle", "hetzner"]
