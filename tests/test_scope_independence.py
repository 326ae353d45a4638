"""Scopes are independent: running on all scopes at once equals the union of per-scope runs."""

import pytest
from conftest import rows_of

from skyshelf.plans import analyses, checks, views
from skyshelf.sources.tables import read_catalog

PER_SCOPE = [views.family_representatives, analyses.cheapest_match, analyses.cloud_overview,
             analyses.type_growth, analyses.kv_node_value, checks.catalog_coverage_report]


@pytest.mark.parametrize("plan", PER_SCOPE, ids=[p.__name__ for p in PER_SCOPE])
def test_all_scopes_equal_union_of_scopes(spark, sf001, plan):
    catalog = read_catalog(spark, sf001)
    # Every scope of two clouds: one large, one small.
    scopes = [tuple(r) for r in catalog.where(catalog.cloud.isin("aws", "hetzner"))
              .select("cloud", "region", "snapshot_date").distinct().collect()]
    chosen = None
    for cloud, region, snap in scopes:
        one = catalog.where((catalog.cloud == cloud) & (catalog.region == region) & (catalog.snapshot_date == snap))
        chosen = one if chosen is None else chosen.unionByName(one)
    together = rows_of(plan(chosen))
    separately = []
    for cloud, region, snap in scopes:
        one = catalog.where((catalog.cloud == cloud) & (catalog.region == region) & (catalog.snapshot_date == snap))
        separately += rows_of(plan(one.repartition(3)))
    assert together == sorted(separately, key=repr)
