"""Analyses whose default parameters name specific instances, on a small catalog made up for the test."""

import os
from datetime import date

import pytest
from conftest import assert_same_rows, duck_rows, rows_of

from skyshelf import jobs
from skyshelf.plans import analyses
from skyshelf.schema import CATALOG_SCHEMA, STORED_COLUMNS

D1, D2 = date(2025, 1, 1), date(2025, 6, 1)


def _row(**kv):
    base = {c: None for c in STORED_COLUMNS}
    base.update(cloud="aws", region="r1", snapshot_date=D1, accelerators=0, arch="x86_64", is_current=True,
                is_shared_family=False, storage_count=0, category="Compute optimized")
    base.update(kv)
    if base["vcpus"] is not None and base["vcpus_base"] is None:
        base["vcpus_base"] = float(base["vcpus"])
    return tuple(base[c] for c in STORED_COLUMNS)


# Made-up instances: a c4.2xlarge baseline, other compute families, an accelerated family with a substitute price.
CATALOG = [
    _row(instance="c4.2xlarge", family="c4", vcpus=8, price_hour=0.4, processor_model="Intel Xeon E5-2666 v3 (Haswell)",
         net_gbitps=1.0, release_year=2015.0, cores=4),
    _row(instance="c4.8xlarge", family="c4", vcpus=36, price_hour=1.6, processor_model="Intel Xeon E5-2666 v3 (Haswell)",
         net_gbitps=10.0, release_year=2015.0, cores=18),
    _row(instance="c6g.2xlarge", family="c6g", vcpus=8, price_hour=0.27, processor_model="AWS Graviton2 Processor",
         arch="arm64", net_gbitps=10.0, release_year=2020.0, cores=8),
    _row(instance="c6a.2xlarge", family="c6a", vcpus=8, price_hour=0.3, processor_model="AMD EPYC 7R13 Processor",
         net_gbitps=12.5, release_year=2021.92, cores=4),
    _row(instance="m5a.2xlarge", family="m5a", vcpus=8, price_hour=0.34, processor_model="AMD EPYC 7571",
         net_gbitps=5.0, release_year=2018.0, cores=4),
    _row(instance="p5.48xlarge", family="p5", vcpus=192, price_hour=0.0, category="GPU instance",
         accelerators=8, accelerator_model="NVIDIA H100", net_gbitps=3200.0, release_year=2023.5, cores=96),
    _row(instance="p5.4xlarge", family="p5", vcpus=16, price_hour=None, category="GPU instance",
         accelerators=1, accelerator_model="NVIDIA H100", net_gbitps=100.0, release_year=2023.5, cores=8),
    _row(instance="trn2.48xlarge", family="trn2", vcpus=192, price_hour=None, category="Machine Learning ASIC Instances",
         accelerators=16, accelerator_model="Trainium2", net_gbitps=3200.0, release_year=2024.9, cores=96),
    _row(instance="c4.2xlarge", family="c4", vcpus=8, price_hour=0.0, region="r2",
         processor_model="Intel Xeon E5-2666 v3 (Haswell)"),
    _row(instance="c6g.2xlarge", family="c6g", vcpus=8, price_hour=0.25, region="r2", arch="arm64",
         processor_model="AWS Graviton2 Processor"),
    _row(instance="c6g.2xlarge", family="c6g", vcpus=8, price_hour=0.26, snapshot_date=D2, arch="arm64",
         processor_model="AWS Graviton2 Processor", net_gbitps=10.0),
]
SCORES = [("c4.2xlarge", "specint_full_peak", 20.0), ("c6g.2xlarge", "specint_full_peak", 30.0),
          ("c6g.2xlarge", "specint_full_peak", 30.0), ("c6a.2xlarge", "specint_full_peak", 33.0),
          ("m5a.2xlarge", "specint_full_peak", 25.0), ("c4.2xlarge", "tpch_sf10_geomean_time", 0.058),
          ("c6a.2xlarge", "tpch_sf10_geomean_time", 0.041), ("c6g.2xlarge", "tpch_sf10_geomean_time", 0.055)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made-up-catalog"))
    spark.createDataFrame(CATALOG, CATALOG_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "instance_catalog.parquet"))
    spark.createDataFrame(SCORES, "instance string, benchmark string, value double").coalesce(1).write.parquet(
        os.path.join(folder, "bench_scores.parquet"))
    return folder


# Expected row counts, worked out by hand: the baseline is kept in its own scope, m5a is dropped, a scope whose
# baseline is priced 0 gives nothing; representatives need the comparable slice; groups with NULL years stay.
CASES = [
    (jobs.normalized_benchmark_value, analyses.NORMALIZED_BENCHMARK_VALUE_SQL, 4),
    (jobs.normalized_query_time_value, analyses.NORMALIZED_QUERY_TIME_VALUE_SQL, 3),
    (jobs.memory_bandwidth_value, analyses.MEMORY_BANDWIDTH_VALUE_SQL, 5),
    (jobs.accelerator_value, analyses.ACCELERATOR_VALUE_SQL, 2),
    (jobs.core_count_trend, analyses.CORE_COUNT_TREND_SQL, 6),
]


@pytest.mark.parametrize("job,sql,expected_rows", CASES, ids=[c[0].__name__ for c in CASES])
def test_made_up_catalog(spark, tables, job, sql, expected_rows):
    got = rows_of(job(spark, tables))
    assert len(got) == expected_rows
    assert_same_rows(got, duck_rows(sql, tables, ["instance_catalog", "bench_scores"]))


def test_normalized_values(spark, tables):
    rows = {r.instance: r for r in jobs.normalized_benchmark_value(spark, tables).collect()}
    # Baseline: 20 / 0.4 = 50 per dollar. c6g counts twice because its score is listed twice.
    assert abs(rows["c6a.2xlarge"].normalized - (33.0 / 0.3) / 50.0) < 1e-9
    assert rows["c6g.2xlarge"].vendor == "Graviton" and rows["c6a.2xlarge"].vendor == "AMD"
    assert "m5a.2xlarge" not in rows


def test_accelerator_value_uses_substitute_prices(spark, tables):
    rows = {r.instance: r.tflops_hours_per_usd for r in jobs.accelerator_value(spark, tables).collect()}
    assert abs(rows["p5.48xlarge"] - 8 * 67.0 * 3600 / 55.04 / 1000) < 1e-9
    assert abs(rows["trn2.48xlarge"] - 16 * 181.0 * 3600 / 35.0 / 1000) < 1e-9
