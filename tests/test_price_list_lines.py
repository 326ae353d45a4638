"""Price list files as lines: made-up files in the public layout, compared with reading each file whole."""

import json
import os
from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from skyshelf.sources.price_list_lines import ingest_price_lists

DAY = date(2025, 1, 1)
SCHEMA = "file_id long, line_no long, region_code string, snapshot_date date, line string"


def product(sku, kind="m5.large", **more):
    return f'"{sku}": ' + json.dumps({"sku": sku, "productFamily": "Compute Instance", "attributes": {"instanceType": kind, **more}})


def price(sku, usd="0.1", rate="R1"):
    return f'"{sku}": ' + json.dumps({f"{sku}.T": {"priceDimensions": {rate: {"unit": "Hrs", "pricePerUnit": {"USD": usd}}}}})


GOOD = [
    '{"formatVersion": "v1", "products": {', product("A") + ",", product("B", "c5.large", tenancy="Shared") + ",",
    product("A", 'odd } , " name') + ",", product("N"), '}, "terms": {"OnDemand": {', price("A") + ",", price("X", None) + ",",
    price("A", "0.2", "R2") + ",", '"B": {}', '}, "Reserved": {', price("B", "n/a"), "}}}",
]
FILES = {
    1: GOOD,
    2: GOOD[:-1],  # broken off between lines
    3: [*GOOD[:7], GOOD[7][:40]],  # broken off inside a line
    4: ["{", '"products": {', "},", "", '"terms": {"OnDemand": {', "}}", "}"],
    5: [line.rstrip(",") for line in GOOD],  # commas are missing
    6: ['{"products": {', product("A"), '}, "products": {', product("C"), '}, "terms": {"OnDemand": {', price("A") + ",", price("C"), "}}}"],
    7: ["[1, 2]"],
    8: [GOOD[0], product("A").replace('"Compute Instance"', "NaN"), '}, "terms": {}}'],
    9: ['{"products": {"A": {', '"productFamily": "Compute Instance"', "}}}"],
}


def read_whole(rows):
    """All prices of files given as rows, each file read as one document."""
    files = defaultdict(dict)
    for file_id, line_no, region, day, line in rows:
        files[file_id][line_no] = (region, day, line)
    out = []
    for file_id, lines in files.items():
        if set(lines) != set(range(1, max(lines) + 1)):
            continue
        try:
            document = json.loads("\n".join(lines[k][2] for k in sorted(lines)), parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        if not isinstance(document, dict):
            continue
        for kind, skus in document.get("terms", {}).items():
            for sku, terms in skus.items():
                p = document.get("products", {}).get(sku, {})
                a = p.get("attributes", {})
                for term, offer in terms.items():
                    for rate, d in offer["priceDimensions"].items():
                        usd = d.get("pricePerUnit", {}).get("USD")
                        usd = float(usd) if usd and usd != "n/a" else None
                        out.append((file_id, *lines[1][:2], kind, sku, term, rate, d.get("unit"), usd, p.get("productFamily"),
                                    a.get("instanceType"), a.get("operatingSystem"), a.get("tenancy")))
    return sorted(out, key=repr)


def test_files_give_the_prices_of_the_whole_document(spark, tmp_path):
    rows = [(f, k + 1, f"r{f}", DAY, line) for f, lines in FILES.items() for k, line in enumerate(lines)]
    rows = [r for r in rows if r[:2] != (10, 3)] + [(10, k + 1, "r", DAY, x) for k, x in enumerate(GOOD) if k != 4] + rows[3:6]
    got = ingest_price_lists(spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "lists"))
    assert sorted(map(tuple, got.collect()), key=repr) == read_whole(rows)
    files = spark.read.parquet(str(tmp_path / "lists" / "files"))
    status = {r.file_id: r.status for r in files.collect()}
    assert status == {1: "ok", 2: "invalid", 3: "invalid", 4: "ok", 5: "invalid", 6: "ok", 7: "ok", 8: "invalid", 9: "layout", 10: "incomplete"}
    products = spark.read.parquet(str(tmp_path / "lists" / "products"))
    assert sorted((r.file_id, r.sku) for r in products.collect()) == [(1, "A"), (1, "B"), (1, "N"), (6, "C")]


def test_stored_lines(spark, sf001, tmp_path):
    lines = spark.read.parquet(os.path.join(sf001, "price_list_lines.parquet"))
    got = ingest_price_lists(lines, str(tmp_path / "lists"))
    want = read_whole(map(tuple, lines.select(*SCHEMA.replace(",", "").split()[::2]).collect()))
    assert sorted(map(tuple, got.collect()), key=repr) == want and len(want) > 100


def test_one_large_file_is_read_by_many_tasks(spark, tmp_path):
    """The lines of one file, dealt over eight partitions, are parsed where they lie."""
    n = 4000
    body = [product(f"S{k}") + ("," if k < n - 1 else "") for k in range(n)]
    lines = ['{"products": {', *body, '}, "terms": {"OnDemand": {', price("S7"), "}}}"]
    rows = spark.createDataFrame([(1, k + 1, "r", DAY, x) for k, x in enumerate(lines)], SCHEMA).repartition(8)
    got = ingest_price_lists(rows, str(tmp_path / "lists"))
    assert [(r.sku, r.instance_type) for r in got.collect()] == [("S7", "m5.large")]
    assert spark.read.parquet(str(tmp_path / "lists" / "products")).agg(F.count_distinct("sku")).first()[0] == n
