"""Physical-plan checks: no Python outside the HTML parse, no single-task steps, no pairing joins."""

import pytest

from skyshelf import jobs

# Jobs that only read and compute (the ones that write are checked by their own tests).
READ_ONLY = [
    "comparable_instances", "family_representatives", "accelerated_instances", "shared_instances", "cloud_overview",
    "newest_families", "cheapest_match", "cheapest_region_for_shape", "shape_price_comparison", "type_growth",
    "network_value_trend", "gpu_price_comparison", "kv_node_value", "kv_node_pareto_front", "vendor_mix",
    "core_count_trend", "normalized_benchmark_value", "normalized_query_time_value", "memory_capacity_value",
    "memory_bandwidth_value", "network_value", "ssd_capacity_value", "ssd_iops_per_device", "accelerator_value",
    "ssd_effective_bandwidth", "regional_price_spread", "diff_summary", "diff_keys", "diff_values", "diff_examples",
    "price_change_history", "instance_lifecycle", "catalog_coverage_report", "catalog_duplicate_keys",
    "eur_usd_rates", "hetzner_offers", "ovh_flavors", "ovh_local_storage", "ovh_category_and_flags", "oracle_rates",
    "stackit_flavors", "stackit_shared_families", "aws_on_demand_prices", "aws_release_years", "aws_burst_baseline",
    "aws_network", "aws_accelerators", "aws_ebs_limits", "aws_local_storage", "aws_memory_and_arch",
    "aws_retired_spec_fallback", "gcp_machine_types", "gcp_family_category", "gcp_local_ssd", "gcp_unit_rates",
    "gcp_instance_price", "azure_vm_specs", "azure_family_category", "azure_local_storage", "azure_currency",
    "azure_cheapest_prices", "azure_accelerators",
]
PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
# An unpartitioned window or a global sort-free aggregate both need all rows in one task.
SINGLE_TASK = "SinglePartition"


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [p for p in PAIRING if p in plan], plan
    assert not [p for p in PYTHON if p in plan], plan
    assert SINGLE_TASK not in plan, plan


def test_html_parse_is_the_only_python_step(spark, sf001):
    plan = jobs.extract_html_elements(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_single_task_check_catches_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert SINGLE_TASK in df._jdf.queryExecution().executedPlan().toString()
