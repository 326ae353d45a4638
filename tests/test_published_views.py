"""Columns of the published views, written out by hand."""

from skyshelf.plans.publish import describe_views
from skyshelf.schema import CATALOG_SCHEMA

SCOPE = "cloud region snapshot_date"
SLICE = ("instance family category price_hour release_year ram_gib vcpus cores processor_model arch net_gbitps net_peak_gbitps "
         "storage_gb storage_count storage_read_iops storage_write_iops storage_is_ssd storage_is_nvme ebs_iops ebs_gbitps "
         "ebs_peak_iops ebs_peak_gbitps")
WHOLE = ("instance family category price_hour ram_gib vcpus vcpus_base cores processor_model arch net_gbitps net_peak_gbitps "
         "storage_gb storage_count storage_is_ssd storage_is_nvme ebs_iops ebs_gbitps ebs_peak_iops ebs_peak_gbitps accelerators "
         "accelerator_model accelerator_gib is_current storage_read_iops storage_write_iops release_year")
COLUMNS = {
    "instances": f"{SCOPE} {SLICE}", "instances_family": f"{SCOPE} {SLICE}", "instances_accel": f"{SCOPE} {WHOLE}",
    "instances_shared": f"{SCOPE} {WHOLE}", "instances_all": f"{SCOPE} {WHOLE} is_shared_family",
}


def test_views_lead_with_their_scope(spark):
    found = describe_views(spark, spark.createDataFrame([], CATALOG_SCHEMA)).collect()
    for view, columns in COLUMNS.items():
        rows = sorted((r.position, r.column_name) for r in found if r.view == view)
        assert rows == list(enumerate(columns.split(), start=1))
    types = {r.column_name: r.data_type for r in found}
    assert types["snapshot_date"] == "date" and types["vcpus"] == "bigint" and types["is_shared_family"] == "boolean"
