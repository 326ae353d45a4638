"""The whole GCP build on inputs made up for the test: unit-rate pricing, local SSD, GPUs and a Tier_1 variant."""

from datetime import date, datetime

from skyshelf.providers import gcp

D = date(2025, 1, 1)
TYPES_SCHEMA = ("zone_key string, snapshot_date date, pos bigint, name string, description string, guest_cpus bigint, "
                "memory_mb bigint, is_shared_cpu boolean, architecture string, accelerators array<struct<"
                "guest_accelerator_type:string, guest_accelerator_count:bigint>>, bundled_local_ssds struct<"
                "partition_count:bigint, default_interface:string>, deprecated_state string")
SKUS_SCHEMA = ("sku_id string, snapshot_date date, pos bigint, description string, service_regions array<string>, "
               "category struct<service_display_name:string, resource_family:string, resource_group:string, "
               "usage_type:string>, pricing_info array<struct<effective_time:timestamp, summary:string, "
               "usage_unit:string, tiered_rates:array<struct<start_usage_amount:double, currency_code:string, "
               "units:bigint, nanos:bigint>>>>")
DOCS_SCHEMA = "page_id bigint, provider string, url string, snapshot_date date, fetched_at timestamp, html string"


def _sku(pos, description, group, rate_nanos, family="Compute"):
    info = [(datetime(2024, 1, 1), "", "h", [(0.0, "USD", 0, rate_nanos)])]
    return (f"S{pos}", D, pos, description, ["r1"], ("Compute Engine", family, group, "OnDemand"), info)


def test_gcp_catalog_prices_and_tier1(spark):
    types = spark.createDataFrame([
        ("zones/r1-a", D, 0, "c3-standard-4-lssd", "", 4, 16384, False, "X86_64", [], (1, "NVME"), None),
        ("zones/r1-a", D, 1, "n2-standard-32", "", 32, 131072, False, "X86_64", [], None, None),
        ("zones/r1-b", D, 0, "a2-highgpu-1g", "", 12, 86016, False, None,
         [("nvidia-tesla-a100", 1)], None, None),
    ], TYPES_SCHEMA)
    skus = spark.createDataFrame([
        _sku(0, "C3 Instance Core running in Americas", "CPU", 30_000_000),
        _sku(1, "C3 Instance Ram running in Americas", "RAM", 4_000_000),
        _sku(2, "C3 Instance Local SSD running in Americas", "LocalSSD", 73_000_000),
        _sku(3, "N2 Instance Core running in Americas", "CPU", 31_611_000),
        _sku(4, "N2 Instance Ram running in Americas", "RAM", 4_237_000),
        _sku(5, "A2 Instance Core running in Americas", "CPU", 31_611_000),
        _sku(6, "A2 Instance Ram running in Americas", "RAM", 4_237_000),
    ], SKUS_SCHEMA)
    docs = spark.createDataFrame([
        (1, "gcp", "net", D, datetime(2025, 1, 1), "<h2>N2</h2><table><tr><th>Machine types</th>"
         "<th>Default egress bandwidth (Gbps)</th><th>Tier_1 egress bandwidth (Gbps)</th></tr>"
         "<tr><td>n2-standard-32</td><td>32</td><td>50</td></tr></table>"),
        (2, "gcp", "fees", D, datetime(2025, 1, 1), "<section id='tier_1_networking'><p>N2 machine types</p>"
         "<table><tr><td>Tier_1 networking 50 Gbps (32vCPU)</td><td>$0.50 / 1 hour</td></tr></table></section>"),
    ], DOCS_SCHEMA)
    out = {r.instance: r for r in gcp.gcp_catalog(types, skus, docs, fee_region="r1").collect()}
    # 4 x 0.03 + 16 x 0.004 + 375 x 0.073 / 730 = 0.2215
    assert abs(out["c3-standard-4-lssd"].price_hour - 0.2215) < 1e-9
    assert out["c3-standard-4-lssd"].storage_gb == 375 and out["c3-standard-4-lssd"].storage_read_iops == 170000
    # The GPU has no on-demand rate in the region, so the type is not priced.
    assert out["a2-highgpu-1g"].price_hour is None and out["a2-highgpu-1g"].accelerator_model == "NVIDIA A100"
    base = 32 * 0.031611 + 128 * 0.004237
    assert abs(out["n2-standard-32"].price_hour - base) < 1e-9 and out["n2-standard-32"].net_gbitps == 32.0
    tier1 = out["n2-standard-32-tier1"]
    assert abs(tier1.price_hour - (base + 0.5)) < 1e-9 and tier1.net_gbitps == 50.0
    assert tier1.family == "n2-standard-tier1"


def test_tier1_fees_read_series_lists(spark):
    docs = spark.createDataFrame([
        (1, "gcp", "fees", D, datetime(2025, 1, 1), "<section id='tier_1_networking'><p>C4A machine types</p><table>"
         "<tr><td>50 Gbps (N2, N2D only)</td><td>$0.40 / 1 hour</td></tr>"
         "<tr><td>50 Gbps</td><td>$0.60 / 1 hour</td></tr>"
         "<tr><td>75 Gbps (48vCPU)</td><td>$0.90 / 1 hour</td></tr></table></section>"),
    ], DOCS_SCHEMA)
    got = {(r.series, r.gbps, r.min_vcpus, r.fee_hour) for r in gcp.tier1_fees(docs).collect()}
    assert got == {("n2", 50.0, 0, 0.4), ("n2d", 50.0, 0, 0.4), ("c4a", 50.0, 0, 0.6), ("c4a", 75.0, 48, 0.9)}
