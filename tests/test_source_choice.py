"""Choosing the best usable source of pages per scope, on pages made up for the test."""

import json
from datetime import date, datetime

from skyshelf import jobs
from skyshelf.sources import choice

D = date(2025, 1, 1)
PAGES = "page_id long, provider string, feed string, region string, snapshot_date date, fetched_at timestamp, url string, body string"
COPIES = ("copy_id long, provider string, feed string, region string, snapshot_date date, source string, "
          "stored_at timestamp, url string, body string")
SERVERS = json.dumps({"server_types": [{
    "name": "cx22", "cpu_type": "shared", "architecture": "x86", "cores": 2, "memory": 4, "disk": 40,
    "prices": [{"location": "fsn1", "price_hourly": {"net": "0.01", "gross": "0.0119"}}]}]})
EMPTY = '{"server_types": []}'
BROKEN = SERVERS[:60]


def page(id_, region, body, provider="hetzner", day=1):
    return (id_, provider, "price_list", region, D, datetime(2025, 1, day), f"u{id_}", body)


def copy(id_, region, source, body, provider="hetzner"):
    return (id_, provider, "price_list", region, D, source, datetime(2026, 1, 1), f"c{id_}", body)


def tables(spark):
    landed = spark.createDataFrame([
        page(1, "a", SERVERS), page(2, "a", BROKEN), page(3, "a", SERVERS, day=2), page(4, "b", BROKEN),
        page(5, "c", EMPTY), page(6, "d", None), page(7, "e", "{}", provider="other"),
        page(8, "o", '{"locale": {"currencyCode": "USD"}, "addons": [{}, {}]}', provider="ovh"),
    ], PAGES)
    copies = spark.createDataFrame([
        copy(1, "a", "cache", SERVERS), copy(2, "b", "snapshot", SERVERS), copy(3, "b", "cache", SERVERS),
        copy(4, "b", "cache", BROKEN), copy(5, "d", "cache", BROKEN), copy(6, "d", "elsewhere", SERVERS),
        copy(7, "f", "snapshot", EMPTY), copy(8, "c", "cache", SERVERS),
    ], COPIES)
    return landed, copies


def test_each_scope_takes_its_best_usable_source(spark):
    landed, copies = tables(spark)
    best = choice.best_pages(landed, copies)
    got = sorted((r.region, r.source, r.page_id, r.records) for r in best.collect())
    assert got == [("a", "landed", 1, 1), ("a", "landed", 3, 1), ("b", "cache", 3, 1), ("c", "landed", 5, 0),
                   ("f", "snapshot", 7, 0), ("o", "landed", 8, 2)]
    report = {r.region: (r.source, r.pages, r.records) for r in choice.source_report(landed, copies, best).collect()}
    assert report == {"a": ("landed", 2, 2), "b": ("cache", 1, 1), "c": ("landed", 1, 0), "d": (None, 0, 0),
                      "e": (None, 0, 0), "f": ("snapshot", 1, 0), "o": ("landed", 1, 2)}


def test_a_build_falls_back_to_stored_copies(spark, tmp_path):
    landed, copies = tables(spark)
    landed.where("region = 'b'").write.parquet(str(tmp_path / "feed_pages.parquet"))
    copies.where("region in ('b', 'd')").write.parquet(str(tmp_path / "source_copies.parquet"))
    assert jobs.build_hetzner_catalog(spark, str(tmp_path)).collect() == []
    built = jobs.build_hetzner_catalog(spark, str(tmp_path), with_copies=True)
    assert [(r.instance, r.snapshot_date) for r in built.collect()] == [("cx22", D)]
