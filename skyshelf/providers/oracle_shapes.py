"""Curated Oracle Cloud shape specifications.

Oracle's price list gives rates per part number only; which shapes exist, and
their CPU, memory, network and disk, are curated here
(origin and licence: THIRD_PARTY_LICENSES.txt). Each table is a plain input DataFrame of the build, so an
updated table can be passed in without a release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Memory points of a flexible shape, as multiples of its default GB per OCPU.
MEM_TIERS = [0.25, 0.5, 1.0, 2.0]
# OCPU counts a flexible shape is listed at (below its maximum), plus the maximum itself.
FLEX_SIZES = [1, 2, 4, 8, 16, 32, 64]
# Families of the free-tier micro shape, listed as shared.
MICRO_FAMILIES = ["VM.Standard.E2.Micro"]

FLEX_SCHEMA = ("shape string, cpu string, arch string, vcpu_per_ocpu int, cores_per_ocpu int, max_ocpu int, "
               "net_per_ocpu double, net_cap double, mem_per_ocpu double, mem_max double, category string, "
               "year double, is_current boolean, ocpu_part string, mem_part string")
# Flexible VM shapes.
FLEX = [
    ("VM.Standard3.Flex", "Intel Xeon Platinum 8358 (Ice Lake)", "x86_64", 2, 1,
     32, 1.0, 32.0, 16.0, 512.0, "General purpose", 2022.0, True, "B94176", "B94177"),
    ("VM.Optimized3.Flex", "Intel Xeon 6354 (Ice Lake)", "x86_64", 2, 1,
     18, 4.0, 40.0, 16.0, 256.0, "Compute optimized", 2021.0, True, "B93311", "B93312"),
    ("VM.Standard.E3.Flex", "AMD EPYC 7742 (Rome)", "x86_64", 2, 1,
     64, 1.0, 40.0, 16.0, 1024.0, "General purpose", 2020.0, False, "B92306", "B92307"),
    ("VM.Standard.E4.Flex", "AMD EPYC 7J13 (Milan)", "x86_64", 2, 1,
     64, 1.0, 40.0, 16.0, 1024.0, "General purpose", 2021.0, True, "B93113", "B93114"),
    ("VM.Standard.E5.Flex", "AMD EPYC 9J14 (Genoa)", "x86_64", 2, 1,
     126, 1.0, 40.0, 16.0, 1049.0, "General purpose", 2023.0, True, "B97384", "B97385"),
    ("VM.Standard.E6.Flex", "AMD EPYC 9J45 (Turin)", "x86_64", 2, 1,
     126, 1.0, 99.0, 16.0, 1454.0, "General purpose", 2025.0, True, "B111129", "B111130"),
    ("VM.Standard.A1.Flex", "Ampere Altra Q80-30", "arm64", 1, 1,
     76, 1.0, 40.0, 6.0, 472.0, "General purpose", 2021.0, True, "B93297", "B93298"),
    ("VM.Standard.A2.Flex", "Ampere AmpereOne A160-30", "arm64", 2, 2,
     78, 1.0, 78.0, 16.0, 946.0, "General purpose", 2024.0, True, "B109529", "B109530"),
    ("VM.Standard.A4.Flex", "Ampere AmpereOne M A06-36M", "arm64", 2, 2,
     45, 1.0, 100.0, 16.0, 700.0, "General purpose", 2025.0, True, "B112145", "B112146"),
]

FIXED_SCHEMA = ("instance string, family string, cpu string, arch string, vcpus bigint, cores bigint, "
                "ram_gib double, net_gbps double, category string, year double, is_current boolean, "
                "ocpu_part string, ocpus int")
# Fixed previous-generation VM shapes, priced per OCPU with memory included.
FIXED = [
    ("VM.Standard.E2.1", "VM.Standard.E2", "AMD EPYC 7551 (Naples)", "x86_64",
     2, 1, 8.0, 0.7, "General purpose", 2018.0, False, "B90425", 1),
    ("VM.Standard.E2.2", "VM.Standard.E2", "AMD EPYC 7551 (Naples)", "x86_64",
     4, 2, 16.0, 1.4, "General purpose", 2018.0, False, "B90425", 2),
    ("VM.Standard.E2.4", "VM.Standard.E2", "AMD EPYC 7551 (Naples)", "x86_64",
     8, 4, 32.0, 2.8, "General purpose", 2018.0, False, "B90425", 4),
    ("VM.Standard.E2.8", "VM.Standard.E2", "AMD EPYC 7551 (Naples)", "x86_64",
     16, 8, 64.0, 5.6, "General purpose", 2018.0, False, "B90425", 8),
    ("VM.Standard.E2.1.Micro", "VM.Standard.E2.Micro", "AMD EPYC 7551 (Naples)", "x86_64",
     2, 1, 1.0, 0.48, "General purpose", 2019.0, False, "B91444", 1),
    ("VM.Standard2.1", "VM.Standard2", "Intel Xeon Platinum 8167M (Skylake)", "x86_64",
     2, 1, 15.0, 1.0, "General purpose", 2018.0, False, "B88317", 1),
    ("VM.Standard2.2", "VM.Standard2", "Intel Xeon Platinum 8167M (Skylake)", "x86_64",
     4, 2, 30.0, 2.0, "General purpose", 2018.0, False, "B88317", 2),
    ("VM.Standard2.4", "VM.Standard2", "Intel Xeon Platinum 8167M (Skylake)", "x86_64",
     8, 4, 60.0, 4.1, "General purpose", 2018.0, False, "B88317", 4),
    ("VM.Standard2.8", "VM.Standard2", "Intel Xeon Platinum 8167M (Skylake)", "x86_64",
     16, 8, 120.0, 8.2, "General purpose", 2018.0, False, "B88317", 8),
    ("VM.Standard2.16", "VM.Standard2", "Intel Xeon Platinum 8167M (Skylake)", "x86_64",
     32, 16, 240.0, 16.4, "General purpose", 2018.0, False, "B88317", 16),
    ("VM.Standard2.24", "VM.Standard2", "Intel Xeon Platinum 8167M (Skylake)", "x86_64",
     48, 24, 320.0, 24.6, "General purpose", 2018.0, False, "B88317", 24),
]

METAL_SCHEMA = ("instance string, family string, cpu string, arch string, ocpus int, vcpus bigint, cores bigint, "
                "ram_gib double, net_gbps double, storage_gb bigint, storage_count bigint, year double, "
                "is_current boolean, ocpu_part string, mem_part string")
# Bare-metal shapes, priced per OCPU plus memory GB with the family's VM rates.
METAL = [
    ("BM.Standard.E4.128", "BM.Standard.E4", "AMD EPYC 7J13 (Milan)", "x86_64",
     128, 256, 128, 2048.0, 100.0, None, None, 2021.0, True, "B93113", "B93114"),
    ("BM.Standard.E5.192", "BM.Standard.E5", "AMD EPYC 9J14 (Genoa)", "x86_64",
     192, 384, 192, 2304.0, 100.0, None, None, 2023.0, True, "B97384", "B97385"),
    ("BM.Standard.E6.256", "BM.Standard.E6", "AMD EPYC 9J45 (Turin)", "x86_64",
     256, 512, 256, 3072.0, 200.0, None, None, 2025.0, True, "B111129", "B111130"),
    ("BM.Standard3.64", "BM.Standard3", "Intel Xeon Platinum 8358 (Ice Lake)", "x86_64",
     64, 128, 64, 1024.0, 100.0, None, None, 2022.0, True, "B94176", "B94177"),
    ("BM.Optimized3.36", "BM.Optimized3", "Intel Xeon 6354 (Ice Lake)", "x86_64",
     36, 72, 36, 512.0, 100.0, 3840, 1, 2021.0, True, "B93311", "B93312"),
    ("BM.Standard.A1.160", "BM.Standard.A1", "Ampere Altra Q80-30", "arm64",
     160, 160, 160, 1024.0, 100.0, None, None, 2021.0, True, "B93297", "B93298"),
]

DENSE_SCHEMA = ("shape string, cpu string, arch string, vcpu_per_ocpu int, cores_per_ocpu int, category string, "
                "year double, is_current boolean, ocpu_part string, mem_part string, nvme_part string, "
                "configs array<struct<ocpu:int, ram_gib:double, nvme_gb:bigint, drives:bigint, net_gbps:double, "
                "read_iops:bigint, write_iops:bigint>>")
# Dense-I/O shapes with local NVMe: one configuration per (OCPUs, RAM, NVMe GB, drives, network, IOPS).
DENSE = [
    ("VM.DenseIO.E4.Flex", "AMD EPYC 7J13 (Milan)", "x86_64", 2, 1,
     "Storage optimized", 2022.0, True, "B93121", "B93122", "B93123", [
         (8, 128.0, 6800, 1, 8.0, 230000, 230000),
         (16, 256.0, 13600, 2, 16.0, 460000, 460000),
         (32, 512.0, 27200, 4, 32.0, 920000, 920000),
     ]),
    ("VM.DenseIO.E5.Flex", "AMD EPYC 9J14 (Genoa)", "x86_64", 2, 1,
     "Storage optimized", 2024.0, True, "B98202", "B98203", "B98204", [
         (8, 96.0, 6800, 1, 8.0, 290000, 290000),
         (16, 192.0, 13600, 2, 16.0, 580000, 580000),
         (24, 288.0, 20400, 3, 24.0, 870000, 870000),
         (32, 384.0, 27200, 4, 32.0, 1160000, 1160000),
         (40, 480.0, 34000, 5, 40.0, 1450000, 1450000),
         (48, 576.0, 40800, 6, 48.0, 1740000, 1740000),
     ]),
    ("BM.DenseIO.E4", "AMD EPYC 7J13 (Milan)", "x86_64", 2, 1,
     "Bare metal", 2022.0, True, "B93121", "B93122", "B93123", [
         (128, 2048.0, 54400, 8, 100.0, 1880000, 1880000),
     ]),
    ("BM.DenseIO.E5", "AMD EPYC 9J14 (Genoa)", "x86_64", 2, 1,
     "Bare metal", 2024.0, True, "B98202", "B98203", "B98204", [
         (128, 1536.0, 81600, 12, 100.0, 3400000, 3400000),
     ]),
]

GPU_SCHEMA = ("instance string, family string, cpu string, arch string, vcpus bigint, cores bigint, ram_gib double, "
              "gpu_model string, gpus bigint, gpu_gib double, net_gbps double, storage_gb bigint, "
              "storage_count bigint, year double, is_current boolean, gpu_part string")
# GPU shapes, priced per GPU with host CPU, memory and local disk included.
GPU = [
    ("VM.GPU2.1", "VM.GPU2", "Intel Xeon Platinum 8167M", "x86_64", 24, 12, 72.0,
     "NVIDIA Tesla P100", 1, 16.0, 8.0, None, None, 2018.0, False, "B88518"),
    ("VM.GPU3.1", "VM.GPU3", "Intel Xeon Platinum 8167M", "x86_64", 12, 6, 90.0,
     "NVIDIA Tesla V100", 1, 16.0, 4.0, None, None, 2018.0, False, "B89734"),
    ("VM.GPU3.2", "VM.GPU3", "Intel Xeon Platinum 8167M", "x86_64", 24, 12, 180.0,
     "NVIDIA Tesla V100", 2, 16.0, 8.0, None, None, 2018.0, False, "B89734"),
    ("VM.GPU3.4", "VM.GPU3", "Intel Xeon Platinum 8167M", "x86_64", 48, 24, 360.0,
     "NVIDIA Tesla V100", 4, 16.0, 24.6, None, None, 2018.0, False, "B89734"),
    ("VM.GPU.A10.1", "VM.GPU.A10", "Intel Xeon Platinum 8358", "x86_64", 30, 15, 240.0,
     "NVIDIA A10", 1, 24.0, 24.0, None, None, 2022.0, True, "B95909"),
    ("VM.GPU.A10.2", "VM.GPU.A10", "Intel Xeon Platinum 8358", "x86_64", 60, 30, 480.0,
     "NVIDIA A10", 2, 24.0, 48.0, None, None, 2022.0, True, "B95909"),
    ("BM.GPU.A10.4", "BM.GPU.A10", "Intel Xeon Platinum 8358", "x86_64", 128, 64, 1024.0,
     "NVIDIA A10", 4, 24.0, 100.0, 7680, 2, 2022.0, True, "B95909"),
    ("BM.GPU4.8", "BM.GPU4", "AMD EPYC 7542 (Rome)", "x86_64", 128, 64, 2048.0,
     "NVIDIA A100", 8, 40.0, 50.0, 27200, 4, 2021.0, False, "B92740"),
    ("BM.GPU.A100-v2.8", "BM.GPU.A100-v2", "AMD EPYC 7J13 (Milan)", "x86_64", 256, 128,
     2048.0, "NVIDIA A100", 8, 80.0, 100.0, 27200, 4, 2022.0, True, "B95907"),
    ("BM.GPU.L40S.4", "BM.GPU.L40S", "Intel Xeon 8480+ (Sapphire Rapids)", "x86_64",
     224, 112, 1024.0, "NVIDIA L40S", 4, 48.0, 200.0, 7680, 2, 2024.0, True, "B109479"),
    ("BM.GPU.H100.8", "BM.GPU.H100", "Intel Xeon 8480+ (Sapphire Rapids)", "x86_64",
     224, 112, 2048.0, "NVIDIA H100", 8, 80.0, 100.0, 61440, 16, 2023.0, True, "B98415"),
    ("BM.GPU.H200.8", "BM.GPU.H200", "Intel Xeon 8480+ (Sapphire Rapids)", "x86_64",
     224, 112, 3072.0, "NVIDIA H200", 8, 141.0, 200.0, 30720, 8, 2024.0, True, "B110519"),
    ("BM.GPU.MI300X.8", "BM.GPU.MI300X", "Intel Xeon 8480+ (Sapphire Rapids)", "x86_64",
     224, 112, 2048.0, "AMD Instinct MI300X", 8, 192.0, 100.0, 30720, 8, 2024.0, True, "B109485"),
    ("BM.GPU.B200.8", "BM.GPU.B200", "Intel Xeon 8592+ (Emerald Rapids)", "x86_64",
     256, 128, 4096.0, "NVIDIA B200", 8, 180.0, 400.0, 30720, 8, 2025.0, True, "B110978"),
    ("BM.GPU.GB200.4", "BM.GPU.GB200", "NVIDIA Grace (Arm)", "arm64", 144, 144, 960.0,
     "NVIDIA GB200", 4, 192.0, 400.0, 30720, 4, 2025.0, True, "B110979"),
]


def shape_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The five curated shape tables as DataFrames: flex, fixed, metal, dense and gpu."""
    return {
        "flex": spark.createDataFrame(FLEX, FLEX_SCHEMA),
        "fixed": spark.createDataFrame(FIXED, FIXED_SCHEMA),
        "metal": spark.createDataFrame(METAL, METAL_SCHEMA),
        "dense": spark.createDataFrame(DENSE, DENSE_SCHEMA),
        "gpu": spark.createDataFrame(GPU, GPU_SCHEMA),
    }
