"""The Oracle build with the curated shapes and rates made up for the test (every part priced at a known rate)."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from skyshelf.providers import oracle, oracle_shapes

D = date(2025, 1, 1)


def _parts():
    names = set()
    for shape in oracle_shapes.FLEX:
        names.update(shape[-2:])
    for shape in oracle_shapes.FIXED:
        names.add(shape[-2])
    for shape in oracle_shapes.METAL:
        names.update(shape[-2:])
    for shape in oracle_shapes.DENSE:
        names.update(shape[8:11])
    for shape in oracle_shapes.GPU:
        names.add(shape[-1])
    return sorted(names)


@pytest.fixture(scope="module")
def built(spark):
    # Made-up rates: every part at 0.01, except one OCPU part at 0.05 to tell prices apart.
    rates = spark.createDataFrame([(D, p, 0.05 if p == "B97384" else 0.01) for p in _parts()],
                                  "snapshot_date date, part_number string, rate double")
    scopes = spark.createDataFrame([("uniform", D)], "region string, snapshot_date date")
    shapes = oracle_shapes.shape_tables(spark)
    return oracle.oracle_catalog(shapes, rates, scopes), shapes, rates, scopes


def test_every_shape_kind_is_priced(built):
    catalog, _, _, _ = built
    rows = {r.instance: r for r in catalog.collect()}
    fixed = len(oracle_shapes.FIXED) + len(oracle_shapes.METAL) + len(oracle_shapes.GPU)
    dense = sum(len(d[-1]) for d in oracle_shapes.DENSE)
    flex = len([i for i in rows if ".Flex." in i and not i.startswith("VM.DenseIO")])
    assert len(rows) == fixed + dense + flex and flex > 0
    assert all(r.price_hour is not None for r in rows.values())
    # Fixed VM: OCPUs x OCPU rate. Bare metal: OCPUs x rate + GiB x memory rate.
    assert rows["VM.Standard2.4"].price_hour == pytest.approx(4 * 0.01)
    assert rows["BM.Standard.E5.192"].price_hour == pytest.approx(192 * 0.05 + 2304 * 0.01)
    # Flexible shape at 8 OCPUs and the 1x memory point (16 GB per OCPU): 8 x 0.05 + 128 x 0.01.
    assert rows["VM.Standard.E5.Flex.8-128"].price_hour == pytest.approx(8 * 0.05 + 128 * 0.01)
    # Dense I/O: OCPU + memory + NVMe TB rates; GPU shapes: GPUs x GPU rate.
    assert rows["VM.DenseIO.E4.Flex.8"].price_hour == pytest.approx(8 * 0.01 + 128 * 0.01 + 6.8 * 0.01)
    assert rows["BM.GPU.H100.8"].price_hour == pytest.approx(8 * 0.01)
    assert rows["BM.GPU.H100.8"].accelerator_gib == 640.0
    assert rows["VM.Standard.E2.1.Micro"].is_shared_family and not rows["VM.Standard2.4"].is_shared_family


def test_missing_rate_stops_the_build(spark, built):
    _, shapes, rates, scopes = built
    fewer = rates.where(F.col("part_number") != "B93113")
    assert oracle.missing_rates(shapes, rates, scopes).count() == 0
    missing = {(r.shape, r.role) for r in oracle.missing_rates(shapes, fewer, scopes).collect()}
    assert ("VM.Standard.E4.Flex", "ocpu") in missing and ("BM.Standard.E4.128", "ocpu") in missing
    with pytest.raises(ValueError):
        oracle.oracle_catalog(shapes, fewer, scopes)


def test_all_missing_rates_are_listed_in_a_table(spark, monkeypatch):
    missing = spark.range(12).selectExpr("concat('shape', id) shape", "'ocpu' role", "concat('B', id) part_number",
                                         "0L scopes_priced", "1L scopes")
    monkeypatch.setattr(oracle, "missing_rates", lambda *tables: missing)
    with pytest.raises(ValueError, match="lacks rates for 12 ") as stopped:
        oracle.require_rates({}, None, None)
    path = re.search(r"all listed in ([^,]+),", str(stopped.value))[1]
    assert spark.read.parquet(path).count() == 12
