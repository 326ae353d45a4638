"""Curated AWS lookups: burst credits and specs of retired instance types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# CPU credits earned per hour by burstable sizes; sustained vCPUs are credits / 60.
# t3a and t4g use the t3 figures.
T2_CREDITS = {"nano": 3, "micro": 6, "small": 12, "medium": 24, "large": 36, "xlarge": 54, "2xlarge": 81.6}
T3_CREDITS = {"nano": 6, "micro": 12, "small": 24, "medium": 24, "large": 36, "xlarge": 96, "2xlarge": 192}
BURST_CREDITS = {f"t2.{size}": float(c) for size, c in T2_CREDITS.items()}
for _family in ("t3", "t3a", "t4g"):
    BURST_CREDITS.update({f"{_family}.{size}": float(c) for size, c in T3_CREDITS.items()})

RETIRED_SCHEMA = (
    "instance_type string, vcpus bigint, cores bigint, arch string, ram_gib double, net_gbitps double, "
    "net_peak_gbitps double, storage_gb bigint, storage_count bigint, storage_is_ssd boolean, "
    "storage_is_nvme boolean, ebs_iops bigint, ebs_gbitps double, ebs_peak_iops bigint, ebs_peak_gbitps double, "
    "accelerators bigint, accelerator_model string, accelerator_gib double"
)
# Last known hardware of previous-generation types that are still priced but no
# longer listed by the instance-type API, in RETIRED_SCHEMA order.
RETIRED_SPECS = [
    ("cr1.8xlarge", 32, None, "x86_64", 244.0, None, None, None, 0, None, None, None, None, None, None, 0, None, None),
    ("dl1.24xlarge", 96, 48, "x86_64", 768.0, 100.0, 100.0, 4000, 4, True, True, 80000, 19.0, 80000, 19.0,
     8, "Habana Gaudi HL-205", 256.0),
    ("f1.16xlarge", 64, 32, "x86_64", 976.0, 5.0, 20.0, 3760, 4, True, True, 75000, 14.0, 75000, 14.0,
     8, "Xilinx Virtex UltraScale (VU9P)", 512.0),
    ("f1.2xlarge", 8, 4, "x86_64", 122.0, 2.5, 10.0, 470, 1, True, True, 12000, 1.7, 12000, 1.7,
     1, "Xilinx Virtex UltraScale (VU9P)", 64.0),
    ("f1.4xlarge", 16, 8, "x86_64", 244.0, 5.0, 10.0, 940, 1, True, True, 44000, 3.5, 44000, 3.5,
     2, "Xilinx Virtex UltraScale (VU9P)", 128.0),
    ("g2.2xlarge", 8, None, "x86_64", 15.0, None, None, None, 0, None, None, None, None, None, None, 0, None, None),
    ("g2.8xlarge", 32, None, "x86_64", 60.0, None, None, None, 0, None, None, None, None, None, None, 0, None, None),
    ("g3.16xlarge", 64, None, "x86_64", 488.0, None, None, None, 0, None, None, None, None, None, None, 0, None,
     None),
    ("g3.4xlarge", 16, None, "x86_64", 122.0, None, None, None, 0, None, None, None, None, None, None, 0, None,
     None),
    ("g3.8xlarge", 32, None, "x86_64", 244.0, None, None, None, 0, None, None, None, None, None, None, 0, None,
     None),
    ("g3s.xlarge", 4, None, "x86_64", 30.5, None, None, None, 0, None, None, None, None, None, None, 0, None, None),
    ("i3.metal", 72, 36, "x86_64", 512.0, 25.0, 25.0, 15200, 8, True, True, 80000, 19.0, 80000, 19.0, 0, None,
     None),
    ("p2.16xlarge", 64, None, "x86_64", 732.0, None, None, None, 0, None, None, None, None, None, None, 0, None,
     None),
    ("p2.8xlarge", 32, None, "x86_64", 488.0, None, None, None, 0, None, None, None, None, None, None, 0, None,
     None),
    ("p2.xlarge", 4, None, "x86_64", 61.0, None, None, None, 0, None, None, None, None, None, None, 0, None, None),
    ("p3.16xlarge", 64, 32, "x86_64", 488.0, 5.0, 10.0, None, 0, None, None, 80000, 14.0, 80000, 14.0,
     8, "NVIDIA V100", 128.0),
    ("p3.2xlarge", 8, 4, "x86_64", 61.0, 2.5, 10.0, None, 0, None, None, 10000, 1.75, 10000, 1.75,
     1, "NVIDIA V100", 16.0),
    ("p3.8xlarge", 32, 16, "x86_64", 244.0, 5.0, 10.0, None, 0, None, None, 40000, 7.0, 40000, 7.0,
     4, "NVIDIA V100", 64.0),
    ("u-12tb1.112xlarge", 448, 224, "x86_64", 12288.0, 100.0, 100.0, None, 0, None, None, 160000, 38.0, 160000,
     38.0, 0, None, None),
    ("u-18tb1.112xlarge", 448, 224, "x86_64", 18432.0, 100.0, 100.0, None, 0, None, None, 160000, 38.0, 160000,
     38.0, 0, None, None),
    ("u-24tb1.112xlarge", 448, 224, "x86_64", 24576.0, 100.0, 100.0, None, 0, None, None, 160000, 38.0, 160000,
     38.0, 0, None, None),
    ("u-9tb1.112xlarge", 448, 224, "x86_64", 9216.0, 100.0, 100.0, None, 0, None, None, 160000, 38.0, 160000,
     38.0, 0, None, None),
]


def retired_specs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(RETIRED_SPECS, RETIRED_SCHEMA)
