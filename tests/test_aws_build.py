"""The whole AWS build on inputs made up for the test: one type from the API, one retired, one price-list only."""

from datetime import date, datetime

from skyshelf.providers import aws
from skyshelf.providers.aws_specs import retired_specs

D = date(2025, 1, 1)
PRODUCT_COLUMNS = ["sku", "snapshot_date", "region_code", "file_pos", "product_family", "instance_type",
                   "instance_family", "operating_system", "tenancy", "license_model", "pre_installed_sw",
                   "capacity_status", "market_option", "current_generation", "vcpu", "memory", "physical_processor",
                   "network_performance", "storage", "location", "usage_type", "operation", "processor_features",
                   "clock_speed", "normalization_size_factor", "enhanced_networking"]
TERMS_SCHEMA = ("sku string, snapshot_date date, region_code string, file_pos bigint, term_type string, "
                "offer_term_code string, rate_code string, unit string, begin_range string, end_range string, "
                "description string, effective_date string, price_per_unit struct<USD:string, CNY:string>")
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
    "burstable boolean")
PAGES_SCHEMA = ("page_id bigint, provider string, feed string, region string, snapshot_date date, "
                "fetched_at timestamp, url string, body string")
DOCS_SCHEMA = "page_id bigint, provider string, url string, snapshot_date date, fetched_at timestamp, html string"


def _product(sku, pos, itype, memory, processor):
    values = dict(sku=sku, snapshot_date=D, region_code="r1", file_pos=pos, product_family="Compute Instance",
                  instance_type=itype, instance_family="General purpose", operating_system="Linux", tenancy="Shared",
                  license_model="No License required", pre_installed_sw="NA", capacity_status="Used",
                  market_option="OnDemand", current_generation="Yes", vcpu="8", memory=memory,
                  physical_processor=processor)
    return tuple(values.get(c) for c in PRODUCT_COLUMNS)


def test_aws_catalog_chooses_whole_hardware_records(spark):
    products = spark.createDataFrame([
        _product("S1", 0, "m7g.2xlarge", "32 GiB", "AWS Graviton3 Processor"),
        _product("S2", 1, "p3.2xlarge", "61 GiB", "Intel Xeon E5-2686 v4"),
        _product("S3", 2, "x9.2xlarge", "1,952 GiB", "AWS Graviton9"),
    ], ", ".join(f"{c} {'date' if c == 'snapshot_date' else 'bigint' if c == 'file_pos' else 'string'}"
                 for c in PRODUCT_COLUMNS))
    terms = spark.createDataFrame([
        (s, D, "r1", i, "OnDemand", "T", f"{s}.T.1", "Hrs", "0", "Inf", "", "", (usd, None))
        for i, (s, usd) in enumerate([("S1", "0.3264"), ("S2", "3.06"), ("S3", "1.5")])], TERMS_SCHEMA)
    specs = spark.createDataFrame([
        ("m7g.2xlarge", "r1", D, 0, 0, (8, 8), 32768, ["arm64"],
         ("Up to 15 Gigabit", [("Up to 15 Gigabit", 1.875, 15.0)]), (10000, 1250, 20000, 10000),
         False, None, None, None, None, None, False)], SPECS_SCHEMA)
    pages = spark.createDataFrame([(1, "aws", "release_timeline", "global", D, datetime(2025, 1, 1), "t",
                                    '{"instances": [{"instance_type": "m7g.2xlarge", "release_month": "May", '
                                    '"release_year": 2022}]}')], PAGES_SCHEMA)
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    out = {r.instance: r for r in aws.aws_catalog(products, terms, specs, pages, docs, retired_specs(spark)).collect()}
    api = out["m7g.2xlarge"]
    assert (api.arch, api.ram_gib, api.cores, api.net_gbitps, api.net_peak_gbitps, api.ebs_gbitps) == \
        ("arm64", 32.0, 8, 1.875, 15.0, 1.25)
    assert (api.release_year, api.price_hour, api.family) == (2022.33, 0.3264, "m7g")
    old = out["p3.2xlarge"]
    assert (old.ram_gib, old.cores, old.accelerators, old.accelerator_model, old.ebs_gbitps) == \
        (61.0, 4, 1, "NVIDIA V100", 1.75)
    listed = out["x9.2xlarge"]
    assert (listed.ram_gib, listed.arch, listed.cores, listed.storage_count, listed.accelerators) == \
        (1952.0, "arm64", None, 0, 0)
