"""Provider rules on small rows built here (made up for the tests), with hand-worked expected values."""

from datetime import date, datetime

from pyspark.sql import functions as F

from skyshelf.providers import aws, azure, gcp

SPECS_SCHEMA = (
    "instance_type string, region_code string, snapshot_date date, page_no int, pos int, "
    "vcpu_info struct<default_vcpus:bigint, default_cores:bigint>, memory_mib bigint, "
    "supported_architectures array<string>, network_info struct<network_performance:string, "
    "cards:array<struct<performance:string, baseline_gbps:double, peak_gbps:double>>>, "
    "ebs_info struct<baseline_iops:bigint, baseline_mbps:bigint, maximum_iops:bigint, maximum_mbps:bigint>, "
    "instance_storage_supported boolean, instance_storage_info struct<nvme_support:string, "
    "disks:array<struct<size_gb:bigint, count:bigint, type:string>>>, "
    "gpu_info struct<devices:array<struct<manufacturer:string, name:string, count:bigint>>, total_memory_mib:bigint>, "
    "neuron_info struct<devices:array<struct<manufacturer:string, name:string, count:bigint>>, total_memory_mib:bigint>, "
    "fpga_info struct<devices:array<struct<manufacturer:string, name:string, count:bigint>>, total_memory_mib:bigint>, "
    "media_info struct<devices:array<struct<manufacturer:string, name:string, count:bigint>>, total_memory_mib:bigint>, "
    "burstable boolean"
)
D = date(2025, 1, 1)


def _spec(itype, vcpus, net=None, gpu=None, ebs=None, storage=None, page_no=0, pos=0):
    return (itype, "r1", D, page_no, pos, (vcpus, vcpus // 2), 1024 * vcpus, ["x86_64"], net, ebs,
            storage is not None, storage, gpu, None, None, None, False)


def test_burst_baseline(spark):
    rows = [_spec("t3.micro", 2), _spec("t2.2xlarge", 8), _spec("m7i-flex.large", 2), _spec("m5.large", 2)]
    out = {r.instance_type: r.vcpus_base for r in aws.burst_baseline(spark.createDataFrame(rows, SPECS_SCHEMA)).collect()}
    assert out["t3.micro"] == 0.2
    assert abs(out["t2.2xlarge"] - 1.36) < 1e-9
    assert abs(out["m7i-flex.large"] - 0.8) < 1e-9
    assert out["m5.large"] == 2.0


def test_network_cards_and_cap(spark):
    two = ("170 Gigabit", [("100 Gigabit", 100.0, 100.0), ("100 Gigabit", 100.0, 100.0)])
    text_only = ("Up to 10 Gigabit", [("25 Gigabit", None, None)])
    no_cards = ("170 Gigabit", [])
    rows = [_spec("a.x", 4, two), _spec("b.x", 4, text_only), _spec("c.x", 4, no_cards), _spec("d.x", 4, None)]
    out = {r.instance_type: (r.net_gbitps, r.net_peak_gbitps)
           for r in aws.network(spark.createDataFrame(rows, SPECS_SCHEMA)).collect()}
    assert out["a.x"] == (170.0, 170.0)
    assert out["b.x"] == (25.0, 25.0)
    assert out["c.x"] == (None, None)
    assert out["d.x"] == (None, None)


def test_accelerators_ebs_storage_and_last_listing(spark):
    gpu = ([("NVIDIA", "L4", 0)], 3072)
    rows = [_spec("g.x", 8, gpu=gpu, ebs=(0, 2500, 1000, 0), storage=("required", [(475, 2, "ssd")])),
            _spec("g.x", 8, page_no=0, pos=-1), _spec("n.x", 8)]
    df = spark.createDataFrame(rows, SPECS_SCHEMA)
    acc = {r.instance_type: tuple(r)[3:] for r in aws.accelerators(df).collect()}
    assert acc["g.x"] == (1, "NVIDIA L4", 3.0)
    assert acc["n.x"] == (0, None, None)
    ebs = {r.instance_type: tuple(r)[3:] for r in aws.ebs_limits(df).collect()}
    assert ebs["g.x"] == (None, 2.5, 1000, None)
    st = {r.instance_type: tuple(r)[3:] for r in aws.local_storage(df).collect()}
    assert st["g.x"] == (950, 2, True, True)
    assert st["n.x"] == (0, 0, None, None)


def test_release_year_fraction(spark):
    body = '{"instances": [{"instance_type": "m1.x", "release_month": "November", "release_year": 2021}, ' \
           '{"instance_type": "m2.x", "release_month": "nov", "release_year": 2021}]}'
    pages = spark.createDataFrame(
        [(1, "aws", "release_timeline", "global", D, datetime(2025, 1, 1), "u", body)],
        "page_id bigint, provider string, feed string, region string, snapshot_date date, fetched_at timestamp, "
        "url string, body string")
    out = aws.release_years(pages).collect()
    assert [(r.instance_type, r.release_year) for r in out] == [("m1.x", 2021.83)]


def test_gcp_family_and_local_ssd(spark):
    names = ["c2-standard-30", "z3-highmem-14-standardlssd", "a2-highgpu-1g", "e2-micro"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    fams = {r.name: (r.family, r.category) for r in gcp.family_category(df).collect()}
    assert fams["c2-standard-30"] == ("c2-standard", "Compute optimized")
    assert fams["z3-highmem-14-standardlssd"] == ("z3-highmem-standardlssd", "Memory optimized")
    assert fams["a2-highgpu-1g"] == ("a2-highgpu", "Accelerator optimized")
    assert fams["e2-micro"] == ("e2", "General purpose")
    cases = spark.createDataFrame([("c3-standard-44", 6), ("c4-standard-288-metal", 6), ("z3-highmem-88", 2)],
                                  "name string, n bigint")
    out = {r.name: tuple(r)[1:] for r in cases.select(
        "name", *gcp.local_ssd_columns(F.col("name"), F.col("n"))).collect()}
    assert out["c3-standard-44"] == (2250, 6, 680000, 360000)
    assert out["c4-standard-288-metal"] == (18000, 6, 7200000, 3600000)
    assert out["z3-highmem-88"] == (6000, 2, 1500000, 1000000)


def test_azure_family_category(spark):
    sizes = ["D4s_v5", "E96-48ads_v5", "NC24ads_A100_v4", "B12ms"]
    df = spark.createDataFrame([(s, "virtualMachines") for s in sizes], "size string, resource_type string")
    out = {r.size: (r.family, r.category) for r in azure.family_category(df).collect()}
    assert out == {"D4s_v5": ("Ds_v5", "General purpose"), "E96-48ads_v5": ("Eads_v5", "Memory optimized"),
                   "NC24ads_A100_v4": ("NCads_A100_v4", "GPU"), "B12ms": ("Bms", "General purpose")}


def test_azure_retirement_dates(spark):
    caps = lambda d: [("RetirementDateUtc", d)]
    rows = [("Standard_A1", "virtualMachines", "A1", "l", D, 0, caps("1/5/2020")),
            ("Standard_A2", "virtualMachines", "A2", "l", D, 0, caps("2026-09-30")),
            ("Standard_A3", "virtualMachines", "A3Promo", "l", D, 0, [])]
    df = spark.createDataFrame(rows, "name string, resource_type string, size string, location string, "
                                     "snapshot_date date, pos bigint, capabilities array<struct<name:string, value:string>>")
    out = {r.size: (r.retirement_date, r.is_current) for r in azure.currency(df).collect()}
    assert out["A1"] == (date(2020, 1, 5), False)
    assert out["A2"] == (None, True)
    assert out["A3Promo"] == (None, False)


def _pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id bigint, provider string, feed string, region string, snapshot_date date, "
              "fetched_at timestamp, url string, body string")
