"""Cost of use and reservations, compared with going through every hour, on records made up for the test."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from skyshelf.plans import usage
from skyshelf.plans.usage import reservation_plan, usage_cost_by_month

RECORDS = "cloud string, region string, instance string, started_at timestamp, ended_at timestamp, quantity long"
PRICES = "cloud string, region string, instance string, snapshot_date date, price_hour double"
START = datetime(2025, 12, 20)


def made_up_records():
    rng = random.Random(12)
    rows = []
    for _ in range(60):
        begin = START + timedelta(hours=rng.randrange(24 * 60))
        end = rng.choice([begin + timedelta(hours=rng.randrange(-5, 1000)), begin + timedelta(hours=30), None])
        rows.append(("ovh", "r", rng.choice("AAAB"), begin, end, rng.choice([0, 1, 1, 2, 5])))
    return rows


def every_hour(records):
    for _, _, instance, begin, end, quantity in records:
        if end is not None and quantity > 0:
            while begin < end:
                yield instance, begin, quantity
                begin += timedelta(hours=1)


def test_cost_by_month(spark):
    prices = [("ovh", "r", "A", date(2026, 1, 3), 0.5), ("ovh", "r", "A", date(2026, 1, 20), None), ("ovh", "r", "A", date(2026, 2, 2), 0.0),
              ("ovh", "r", "A", date(2026, 2, 9), 2.0)]
    records = made_up_records()
    want = defaultdict(lambda: [0.0, 0.0, 0.0])
    for instance, hour, quantity in every_hour(records):
        known = [p for *_, name, day, p in prices if name == instance and day <= hour.date()]
        price = known[-1] if known else None
        sums = want[instance, hour.date().replace(day=1)]
        sums[0] += quantity
        sums[1] += quantity if price is None else 0
        sums[2] += quantity * (price or 0)
    got = usage_cost_by_month(spark.createDataFrame(records, RECORDS), spark.createDataFrame(prices + prices[:2], PRICES)).collect()
    assert {(r.instance, r.month): [r.hours, r.unpriced_hours, r.usd] for r in got} == {k: pytest.approx(v, abs=1e-6) for k, v in want.items()}


@pytest.mark.parametrize("large", [1000, usage.LARGE, 0])
@pytest.mark.parametrize("share", [0.6, 0.2])
def test_reservations_have_the_lowest_cost(spark, monkeypatch, share, large):
    monkeypatch.setattr(usage, "LARGE", large)
    records = made_up_records()
    running = defaultdict(Counter)
    for instance, hour, quantity in every_hour(records):
        if datetime(2026, 1, 1) <= hour < datetime(2026, 2, 1):
            running[instance][hour] += quantity
    want = {}
    for instance, hours in running.items():
        cost = lambda n: n * share * 24 * 31 + sum(max(k - n, 0) for k in hours.values())
        best = min(range(max(hours.values()) + 1), key=lambda n: (round(cost(n), 6), n))
        want[instance] = (max(hours.values()), float(sum(hours.values())), best, pytest.approx(1 - cost(best) / cost(0)))
    got = reservation_plan(spark.createDataFrame(records, RECORDS), date(2026, 1, 1), date(2026, 2, 1), share).collect()
    assert {r.instance: (r.peak, r.hours, r.reserved, r.saving) for r in got} == want


@pytest.mark.parametrize("large", [1000, usage.LARGE, 0])
def test_reservations_of_odd_records(spark, monkeypatch, large):
    monkeypatch.setattr(usage, "LARGE", large)
    day = lambda k: datetime(2026, 1, k)
    twice = ("ovh", "r", "A", day(1), day(9), 1)
    records = [
        twice, twice, ("ovh", "r", "a", day(1), day(5), 1), ("ovh", "r", "a", day(5), day(11), 1),
        (None, "r", "A", day(2), day(3), 4), ("r", None, "A", day(2), day(4), 1), (None, None, None, day(2), day(3), 1),
        ("", "r", "A", datetime(2025, 1, 1), datetime(2027, 1, 1), 3), ("ovh", "r", "B", day(3), None, 1), ("ovh", "r", "B", None, day(3), 1),
        ("ovh", "r", "B", day(3), day(3), 1), ("ovh", "r", "B", day(1), day(3), None), ("ovh", "r", "B", day(11), day(12), 1)]
    got = reservation_plan(spark.createDataFrame(records, RECORDS), date(2026, 1, 1), date(2026, 1, 11)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("ovh", "r", "A", 2, 384.0, 2, pytest.approx(0.25)), ("ovh", "r", "a", 1, 240.0, 1, pytest.approx(0.4)),
        (None, "r", "A", 4, 96.0, 0, 0.0), ("r", None, "A", 1, 48.0, 0, 0.0), (None, None, None, 1, 24.0, 0, 0.0),
        ("", "r", "A", 3, 720.0, 3, pytest.approx(0.4))], key=str)
    assert reservation_plan(spark.createDataFrame([], RECORDS), date(2026, 1, 1), date(2026, 1, 11)).collect() == []


def counted(step, metric):
    """What each step of an executed plan counted under a name."""
    found = step.metrics().get(metric)
    below = [n for k in range(step.children().size()) for n in counted(step.children().apply(k), metric)]
    return [found.get().value(), *below] if found.isDefined() else below


def test_reservations_shuffle_each_record_once(spark):
    records = [("ovh", "r", f"A{k}", datetime(2026, 1, 1 + k % 9), datetime(2026, 2, 1 + k % 7), 1) for k in range(200)]
    table = spark.createDataFrame(records, RECORDS)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = reservation_plan(table, date(2026, 1, 1), date(2027, 1, 1))
        assert len(plan.collect()) == len(records)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # once itself, and otherwise only in the counts by which types with very many records are found
    shuffled = sorted(counted(plan._jdf.queryExecution().executedPlan(), "shuffleRecordsWritten"))
    assert shuffled[-1] == len(records) and sum(shuffled) <= 3 * len(records)


def test_reservations_take_no_row_for_each_quiet_day(spark, monkeypatch):
    monkeypatch.setattr(usage, "LARGE", 0)
    records = [("ovh", "r", "A", datetime(2020, 1, 1), datetime(2029, 6, 1, 6), 2), ("ovh", "r", "A", datetime(2025, 1, 1, 12), datetime(2025, 1, 3), 1)]
    table = spark.createDataFrame(records, RECORDS)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = reservation_plan(table, date(2020, 1, 1), date(2030, 1, 1))
        got = plan.collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    days = (date(2029, 6, 1) - date(2020, 1, 1)).days
    assert [(r.peak, r.hours, r.reserved) for r in got] == [(3, 2 * (24 * days + 6) + 36, 2)]
    assert max(counted(plan._jdf.queryExecution().executedPlan(), "numOutputRows")) < 20
