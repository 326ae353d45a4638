"""Building changed scopes only, on landed pages made up for the test."""

import json
from datetime import date, datetime

from skyshelf import jobs

D, E = date(2025, 1, 1), date(2025, 2, 1)
SCHEMA = "page_id long, provider string, feed string, region string, snapshot_date date, fetched_at timestamp, url string, body string"


def servers(price, location="fsn1"):
    return json.dumps({"server_types": [{
        "name": "cx22", "cpu_type": "shared", "architecture": "x86", "cores": 2, "memory": 4, "disk": 40,
        "prices": [{"location": location, "price_hourly": {"net": price, "gross": price}}]}]})


def rate(usd):
    return f"<Cube time='2025-01-01'><Cube currency='USD' rate='{usd}'/></Cube>"


def page(id_, moment, body, region="a", provider="hetzner", day=D):
    return (id_, provider, "price_list", region, day, datetime.fromisoformat(moment), f"u{id_}", body)


PAGES = [
    page(1, "2025-01-31T23:59:59", servers("0.01")),
    page(2, "2025-02-01T00:00:00", servers("0.02")),  # not before the build of February
    page(3, "2025-03-05T00:00:00", servers("0.02")),  # another copy of the latest page
    page(4, "2025-04-05T00:00:00", servers("0.01")),  # an earlier body becomes the latest
    page(5, "2025-05-05T00:00:00", "{broken"),
    page(6, "2025-06-05T00:00:00", rate("1.2"), "eu", "ecb"),
    page(7, "2025-07-05T00:00:00", rate("1.2"), "eu", "ecb"),
    page(8, "2025-02-10T00:00:00", '{"items": []}', "o", "oracle"),
    page(9, "2025-08-10T00:00:00", servers("0.5", "nbg1"), "b", day=E),
]


def test_refreshed_catalog_equals_a_full_build(spark, tmp_path):
    rows = [p for p in PAGES if p[1] != "oracle"]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "feed_pages.parquet"))
    store, folder = str(tmp_path / "store"), str(tmp_path)
    prices = lambda path: {(r.region, r.price_hour) for r in spark.read.parquet(path).collect()}
    steps = []
    for moment in ("2025-02-01", "2025-02-02", "2025-04-01", "2025-07-01", "2025-09-01", "2025-09-01"):
        changed = jobs.refresh_catalog(spark, folder, store, datetime.fromisoformat(moment))
        steps.append(sorted(r.region for r in changed.collect()))
    assert steps == [["a"], ["a"], [], ["a"], ["b"], []]
    jobs.build_hetzner_catalog(spark, folder, str(tmp_path / "full"))
    assert prices(store) == prices(str(tmp_path / "full")) and len(prices(store)) == 2
