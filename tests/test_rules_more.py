"""More provider rules on small rows built here (made up for the tests)."""

from datetime import date, datetime

from pyspark.sql import functions as F

from skyshelf.providers import azure, gcp, oracle
from skyshelf.sources.validation import validate_pages

D = date(2025, 1, 1)
PAGE_SCHEMA = ("page_id bigint, provider string, feed string, region string, snapshot_date date, "
               "fetched_at timestamp, url string, body string")


def test_feed_page_statuses(spark):
    good = '{"server_types": [{"name": "cx22"}, {"name": "cx32"}]}'
    rows = [
        (1, "hetzner", "price_list", "fsn1", D, datetime(2025, 1, 1, 1), "u", good),
        (2, "hetzner", "price_list", "fsn1", D, datetime(2025, 1, 1, 2), "u", good),
        (3, "hetzner", "price_list", "fsn1", D, datetime(2025, 1, 1, 3), "u", '{"server_types": [{"na'),
        (4, "ovh", "price_list", "FR", D, datetime(2025, 1, 1), "o", '{"locale": {"currencyCode": "USD"}, "addons": []}'),
        (5, "ovh", "price_list", "FR", D, datetime(2025, 1, 1), "p", '{"addons": []}'),
        (6, "ecb", "eur_rates", "global", D, datetime(2025, 1, 1), "e", '<Cube currency="USD" rate="1.1"/>'),
        (7, "ecb", "eur_rates", "global", D, datetime(2025, 1, 1), "f", '<Cube currency="JPY" rate="161"/>'),
    ]
    out = {r.page_id: (r.status, r.records) for r in validate_pages(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()}
    assert out == {1: ("ok", 2), 2: ("duplicate", 2), 3: ("malformed", None), 4: ("wrong_currency", 0),
                   5: ("malformed", None), 6: ("ok", 1), 7: ("malformed", None)}


def test_flex_expansion_sizes_and_memory_points(spark):
    flex = spark.createDataFrame(
        [("VM.X.Flex", "cpu", "arm64", 1, 1, 3, 1.0, 2.0, 6.0, 10.0, "General purpose", 2021.0, True, "P1", "P2")],
        "shape string, cpu string, arch string, vcpu_per_ocpu int, cores_per_ocpu int, max_ocpu int, "
        "net_per_ocpu double, net_cap double, mem_per_ocpu double, mem_max double, category string, year double, "
        "is_current boolean, ocpu_part string, mem_part string")
    rates = spark.createDataFrame([(D, "P1", 0.1), (D, "P2", 0.01)], "snapshot_date date, part_number string, rate double")
    scopes = spark.createDataFrame([("uniform", D)], "region string, snapshot_date date")
    rows = {r.instance: (r.ram_gib, r.vcpus, r.net_gbitps, r.price_hour)
            for r in oracle.flex_expansion({"flex": flex}, rates, scopes).collect()}
    # OCPU sizes 1, 2 and the maximum 3; RAM = min(round-half-even(ocpu x 6 x tier), 10), duplicates dropped.
    assert set(rows) == {"VM.X.Flex.1-2", "VM.X.Flex.1-3", "VM.X.Flex.1-6", "VM.X.Flex.1-10",
                         "VM.X.Flex.2-3", "VM.X.Flex.2-6", "VM.X.Flex.2-10",
                         "VM.X.Flex.3-4", "VM.X.Flex.3-9", "VM.X.Flex.3-10"}
    assert rows["VM.X.Flex.2-6"] == (6.0, 2, 2.0, 0.26)
    assert rows["VM.X.Flex.3-10"] == (10.0, 3, 2.0, 0.4)


def test_tier1_fee_takes_greatest_threshold(spark):
    priced = spark.createDataFrame(
        [("r", D, "n2-standard-64", "n2-standard", "n2", 64, 1.0), ("r", D, "n2-standard-8", "n2-standard", "n2", 8, 0.5),
         ("r", D, "c3-standard-8", "c3-standard", "c3", 8, None),
         ("elsewhere", D, "n2-standard-64", "n2-standard", "n2", 64, 1.1)],
        "region string, snapshot_date date, instance string, family string, series string, vcpus bigint, "
        "price_hour double")
    network = spark.createDataFrame(
        [(D, "n2-standard-64", 32.0, 50.0), (D, "n2-standard-8", 16.0, 50.0), (D, "c3-standard-8", 16.0, 50.0)],
        "snapshot_date date, machine_type string, default_gbps double, tier1_gbps double")
    fees = spark.createDataFrame([(D, "n2", 50.0, 0, 0.2), (D, "n2", 50.0, 32, 0.7)],
                                 "snapshot_date date, series string, gbps double, min_vcpus bigint, fee_hour double")
    rows = gcp.tier1_variants(priced, network, fees, fee_region="r").collect()
    assert {r.region for r in rows} == {"r"}
    assert {r.region for r in gcp.tier1_variants(priced, network, fees).collect()} == {"r", "elsewhere"}
    out = {r.instance: (r.family, r.price_hour, r.net_gbitps) for r in rows}
    assert out == {"n2-standard-64-tier1": ("n2-standard-tier1", 1.7, 50.0),
                   "n2-standard-8-tier1": ("n2-standard-tier1", 0.7, 50.0)}


def test_azure_storage_and_gpu_rules(spark):
    caps = lambda **kv: [(k, str(v)) for k, v in kv.items()]
    rows = [
        ("Standard_L8s_v3", "virtualMachines", "L8s_v3", "l", D, 0,
         caps(NvmeDiskSizeInMiB=1831424, NvmeSizePerDiskInMiB=915712, NvmeMaxReadIops=400000)),
        ("Standard_D2_v3", "virtualMachines", "D2_v3", "l", D, 0, caps(MaxResourceVolumeMB=2560)),
        ("Standard_B1s", "virtualMachines", "B1s", "l", D, 0, []),
        ("Standard_NC24ads_A100_v4", "virtualMachines", "NC24ads_A100_v4", "l", D, 0, caps(GPUs=1)),
        ("Standard_NV6ads_A10_v5", "virtualMachines", "NV6ads_A10_v5", "l", D, 0, caps(GPUs=1)),
    ]
    df = spark.createDataFrame(rows, "name string, resource_type string, size string, location string, "
                                     "snapshot_date date, pos bigint, capabilities array<struct<name:string, value:string>>")
    st = {r.size: tuple(r)[3:] for r in azure.local_storage(df).collect()}
    assert st["L8s_v3"] == (1788, 2, True, True, 400000, None)
    assert st["D2_v3"] == (2, 1, True, False, None, None)
    assert st["B1s"] == (None, 0, None, None, None, None)
    acc = {r.size: tuple(r)[3:] for r in azure.accelerators(df).collect()}
    assert acc["NC24ads_A100_v4"] == (1, "NVIDIA A100", 80.0)
    assert acc["NV6ads_A10_v5"] == (1, "NVIDIA A10", 4.0)
    assert acc["B1s"] == (0, None, None)


def test_best_available_source(spark):
    from skyshelf.operators.sources import best_available

    rows = [("a", 0, "override"), ("a", 1, "page"), ("b", 1, "page"), ("b", 1, "page2"), ("b", 2, "fallback"),
            ("c", 2, "fallback"), (None, 1, "page"), (None, 2, "fallback")]
    df = spark.createDataFrame(rows, "k string, priority int, source string")
    out = sorted((r.k or "", r.source) for r in best_available(df, ["k"]).collect())
    assert out == [("", "page"), ("a", "override"), ("b", "page"), ("b", "page2"), ("c", "fallback")]
