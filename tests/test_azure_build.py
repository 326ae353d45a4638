"""The whole Azure build on inputs made up for the test."""

from datetime import date, datetime

from skyshelf.providers import azure

D = date(2025, 1, 1)
SKUS_SCHEMA = ("name string, resource_type string, size string, tier string, location string, snapshot_date date, "
               "pos bigint, capabilities array<struct<name:string, value:string>>")
METERS_SCHEMA = ("meter_id string, arm_sku_name string, arm_region_name string, snapshot_date date, pos bigint, "
                 "retail_price double, unit_price double, currency_code string, unit_of_measure string, "
                 "price_type string, product_name string, meter_name string, sku_name string, "
                 "effective_start timestamp")
DOCS_SCHEMA = "page_id bigint, provider string, url string, snapshot_date date, fetched_at timestamp, html string"


def _caps(**kv):
    return [(k, str(v)) for k, v in kv.items()]


def _meter(i, sku, price, product="Virtual Machines Dv5 Series", meter="D4s v5"):
    return (f"m{i}", sku, "eastus", D, i, price, price, "USD", "1 Hour", "Consumption", product, meter, meter,
            datetime(2024, 1, 1))


def test_azure_catalog(spark):
    skus = spark.createDataFrame([
        ("Standard_D4s_v5", "virtualMachines", "D4s_v5", "Standard", "eastus", D, 0,
         _caps(vCPUs=4, MemoryGB=16, vCPUsPerCore=2, UncachedDiskIOPS=6400, UncachedDiskBytesPerSecond=150000000,
               MaxResourceVolumeMB=0)),
        ("Standard_NC24ads_A100_v4", "virtualMachines", "NC24ads_A100_v4", "Standard", "eastus", D, 1,
         _caps(vCPUs=24, MemoryGB=220, GPUs=1, NvmeDiskSizeInMiB=915712, RetirementDateUtc="1/5/2020")),
        ("Standard_D4s_v5", "disks", "D4s_v5", "Standard", "eastus", D, 2, _caps(vCPUs=99)),
    ], SKUS_SCHEMA)
    meters = spark.createDataFrame([
        _meter(0, "Standard_D4s_v5", 0.192), _meter(1, "Standard_D4s_v5", 0.0384, meter="D4s v5 Spot"),
        _meter(2, "Standard_D4s_v5", 0.376, product="Virtual Machines Dv5 Series Windows"),
        _meter(3, "Standard_NC24ads_A100_v4", 3.673),
    ], METERS_SCHEMA)
    docs = spark.createDataFrame([(1, "azure", "a", D, datetime(2025, 1, 1),
                                   "<table><tr><th>Size</th><th>Max network bandwidth (Mbps)</th></tr>"
                                   "<tr><td>Standard_D4s_v5</td><td>12,500</td></tr></table>")], DOCS_SCHEMA)
    out = {r.instance: r for r in azure.azure_catalog(skus, meters, docs).collect()}
    assert set(out) == {"D4s_v5", "NC24ads_A100_v4"}
    d = out["D4s_v5"]
    assert (d.family, d.category, d.price_hour, d.vcpus, d.cores, d.net_gbitps, d.net_peak_gbitps) == \
        ("Ds_v5", "General purpose", 0.192, 4, 2, 12.5, 12.5)
    assert (d.ebs_iops, d.ebs_gbitps, d.ebs_peak_iops, d.storage_count, d.processor_model, d.release_year) == \
        (6400, 1.2, 6400, 0, "Intel Xeon", 2021.83)
    g = out["NC24ads_A100_v4"]
    assert (g.category, g.accelerators, g.accelerator_model, g.accelerator_gib, g.is_current) == \
        ("GPU", 1, "NVIDIA A100", 80.0, False)
    assert (g.storage_gb, g.storage_is_nvme, g.processor_model, g.price_hour) == (894, True, "AMD EPYC", 3.673)
