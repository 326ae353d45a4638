"""Expected prices compared with a plain least-squares fit, on instances made up for the test."""

import os
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from skyshelf import jobs
from skyshelf.plans.expected_price import expected_price
from skyshelf.sources.tables import read_catalog

SCHEMA = (
    "cloud string, region string, snapshot_date date, instance string, family string, category string, price_hour double, "
    "vcpus long, vcpus_base double, ram_gib double, storage_gb long, net_gbitps double, accelerators long, is_current boolean, "
    "is_shared_family boolean"
)


def made_up_instances():
    """Scopes with free factors, with memory always four times the vCPUs, and with one instance alone."""
    rng, rows = random.Random(4), []
    for region, size in (("free", 60), ("tied", 25), ("few", 3), ("one", 1)):
        for k in range(size):
            vcpus = rng.choice([1, 2, 4, 8, 96])
            ram = vcpus * 4.0 if region == "tied" else rng.choice([1.0, 3.5, 16.0, 700.0])
            disk, net = (None, 10.0) if region == "tied" else (rng.choice([None, 0, 50, 4000]), rng.choice([None, 0.5, 25.0]))
            price = 0.03 * vcpus**0.7 * ram**0.3 * rng.uniform(0.6, 1.6)
            rows.append(("ovh", region, date(2026, 1, 1), f"i{k}", "f", "c", price, vcpus, 1.0 * vcpus, ram, disk, net, 0, True, False))
    return rows


def plain_fit(rows):
    scopes, want = defaultdict(list), {}
    for r in rows:
        scopes[r[:3]].append(r)
    for scope, members in scopes.items():
        factors = np.array([[1, np.log(r[7]), np.log(r[9]), np.log1p(r[10] or 0), np.log1p(r[11] or 0)] for r in members])
        logs = np.log([r[6] for r in members])
        fitted = np.exp(factors @ np.linalg.lstsq(factors, logs, rcond=1e-10)[0])
        want |= {(*scope, r[3]): pytest.approx(x, rel=1e-6) for r, x in zip(members, fitted)}
    return want


def test_expected_prices_equal_a_plain_fit(spark):
    rows = made_up_instances()
    odd = [("ovh", "free", date(2026, 1, 1), f"odd{k}", "f", "c", *x, 1.0, 8.0, 0, 1.0, 0, True, False) for k, x in enumerate([(0.0, 1), (None, 1), (1.0, 0), (1.0, None)])]
    got = expected_price(spark.createDataFrame(rows + rows[:9] + odd, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {(r.cloud, r.region, r.snapshot_date, r.instance): r.expected_hour for r in got} == plain_fit(rows)
    assert all(r.ratio == pytest.approx(r.price_hour / r.expected_hour) for r in got)


def test_expected_prices_over_the_stored_catalog(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    got, sums = jobs.expected_price(spark, folder).collect(), defaultdict(float)
    for r in got:
        sums[r.cloud, r.region, r.snapshot_date] += np.log(r.ratio)
    assert got and max(map(abs, sums.values())) < 1e-6
    assert expected_price(read_catalog(spark, folder).limit(0)).collect() == []
