"""Placing workloads, compared with trying every instance for every workload, on an invented catalog."""

import random
from datetime import date, timedelta

from skyshelf.plans.placement import place_workloads
from skyshelf.schema import CATALOG_SCHEMA

D = date(2025, 1, 1)
NEEDS = "workload_id long, as_of date, vcpus long, ram_gib double, storage_gb long, net_gbitps double, arch string"


def made_up_catalog():
    rng, rows = random.Random(6), []
    for cloud in ("ovh", "hetzner"):
        for region in ("r1", "r2"):
            for snapshot in range(3):
                day = D + timedelta(days=40 * snapshot + (7 if region == "r2" else 0))
                for k in range(40):
                    values = dict(
                        cloud=cloud, region=region, snapshot_date=day, instance=f"i{k}", family=f"f{k % 5}", category="General",
                        price_hour=rng.choice([None, 0.0, 0.1, 0.2, 0.2, 0.4, rng.random()]), ram_gib=float(2 ** rng.randrange(8)),
                        vcpus=2 ** rng.randrange(7), arch=rng.choice(["x86_64", "x86_64", "arm64"]),
                        storage_gb=rng.choice([None, 0, 100, 500]), net_gbitps=rng.choice([None, 1.0, 10.0]), accelerators=0,
                        is_current=True, is_shared_family=k % 9 == 0)
                    rows.append(tuple(values.get(f.name) for f in CATALOG_SCHEMA.fields))
    return rows + rows[:20]


def made_up_workloads():
    rng = random.Random(7)
    return [(k, D + timedelta(days=rng.randrange(-5, 130)), rng.choice([0, 1, 3, 8, 64]), rng.choice([0.0, 3.5, 16.0, 999.0]),
             rng.choice([None, 0, 50, 500]), rng.choice([None, 0.0, 2.0]), rng.choice([None, "X86_64", "arm64", "riscv"])) for k in range(300)]


def try_all(workloads, catalog):
    names = [f.name for f in CATALOG_SCHEMA.fields]
    rows = [dict(zip(names, r)) for r in catalog]
    out = {}
    for id_, as_of, vcpus, ram, storage, net, arch in workloads:
        for cloud in {r["cloud"] for r in rows}:
            latest = {}
            for r in rows:
                if r["cloud"] == cloud and r["snapshot_date"] <= as_of:
                    latest[r["region"]] = max(latest.get(r["region"], r["snapshot_date"]), r["snapshot_date"])
            enough = lambda have, need: need is None or (have is not None and have >= need)
            fitting = [
                (r["price_hour"], r["region"], r["instance"], r["snapshot_date"]) for r in rows
                if r["cloud"] == cloud and latest.get(r["region"]) == r["snapshot_date"] and (r["price_hour"] or 0) > 0
                and not r["is_shared_family"] and enough(r["vcpus"], vcpus) and enough(r["ram_gib"], ram)
                and enough(r["storage_gb"], storage or None) and enough(r["net_gbitps"], net or None)
                and (arch is None or r["arch"] == arch.lower())
            ]
            if fitting:
                price, region, instance, day = min(fitting)
                out[id_, cloud] = (region, day, instance, price, float(int(price * 730 + 0.5)))
    return out


def test_each_workload_gets_the_cheapest_fit(spark):
    catalog, workloads = made_up_catalog(), made_up_workloads()
    placed = place_workloads(spark.createDataFrame(workloads, NEEDS), spark.createDataFrame(catalog, CATALOG_SCHEMA))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in placed.collect()}
    want = try_all(workloads, catalog)
    assert got == want and len(want) > 100
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_no_workloads(spark):
    none = spark.createDataFrame([], NEEDS)
    assert place_workloads(none, spark.createDataFrame(made_up_catalog(), CATALOG_SCHEMA)).collect() == []
