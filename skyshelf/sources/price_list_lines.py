"""Price list files of any size, stored as lines of text, turned into flat product and price tables.

A file is one JSON document. JSON strings hold no line breaks, so each line can be read by itself. Most lines hold
whole members of a map (one product, or one product's prices) and leave the nesting as it is. Only the others say
how the document opens and closes its maps; there are a handful per file. Put together, with a placeholder for each
run of ordinary lines, they show whether the document is valid and which map each run belongs to. So a large file
is read by many tasks and is never put together as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..providers.common import last_per_key
from ..session import cut_lineage

#: Begins the key of a placeholder; the number of the run's first line follows.
RUN = "\x01"
PRICES = "array<struct<term_key:string, rate_code:string, unit:string, usd:string>>"
PRODUCT_COLUMNS = ["product_family", "instance_type", "operating_system", "tenancy"]
PRICE_COLUMNS = ["file_id", "region_code", "snapshot_date", "term_type", "sku", "term_key", "rate_code", "unit", "usd"]


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse(text: str) -> Any:
    return json.loads(text, parse_constant=_not_json)


def whole_members(line: str) -> tuple[dict[str, Any], bool]:
    """The members that a line consists of, and whether a comma follows them; none if it holds anything else."""
    text = line.strip(" \t\r\n")
    comma = text.endswith(",")
    try:
        return parse("{" + text.removesuffix(",") + "}"), comma
    except (ValueError, RecursionError):
        return {}, comma


def outline_marks(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, mark`` of each line; ``mark`` is what the outline needs of it, NULL for whole members and a comma."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for number, line in zip(batch.column("line_no").to_pylist(), batch.column("line").to_pylist()):
                members, comma = whole_members(line or "")
                marks.append((line or "") if not members else None if comma else f"{json.dumps(RUN + str(number))}: 0")
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_id"), batch.column("line_no"), pa.array(marks, pa.string())], ["file_id", "line_no", "mark"]
            )

    return lines.select("file_id", "line_no", "line").mapInArrow(run, "file_id long, line_no long, mark string")


def read_outline(marks: list[tuple[int, str]], last: int) -> tuple[str, list[tuple[str, str | None, int, int]]]:
    """Status of a file and its runs of lines: the map, the term type, the first and the last line.

    ``marks`` has the lines that are no ordinary ones, in order; all others up to ``last`` are ordinary.
    """
    text, at, ends = [], 1, {}
    for number, mark in [*marks, (last + 1, "")]:
        if at < number:
            text.append(f"{json.dumps(RUN + str(at))}: 0,")
            ends[at] = number - 1
        text.append(mark)
        ends[number] = number
        at = number + 1
    try:
        document = parse("\n".join(text))
    except (ValueError, RecursionError):
        return "invalid", []
    as_map = lambda value: value if isinstance(value, dict) else {}
    document = as_map(document)
    maps = [("products", None, as_map(document.get("products")))]
    maps += [("terms", kind, as_map(skus)) for kind, skus in as_map(document.get("terms")).items() if kind[:1] != RUN]
    if any(key[:1] != RUN for *_, members in maps for key in members) or any(k[:1] == RUN for k in as_map(document.get("terms"))):
        return "layout", []
    runs = [(name, kind, int(key[1:])) for name, kind, members in maps for key in members]
    return "ok", [(name, kind, first, ends[first]) for name, kind, first in runs]


def file_outlines(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_id, region_code, snapshot_date, n_lines, status`` and its ``runs`` of lines.

    The status is ``incomplete`` if a line is missing, ``invalid`` if the lines are no JSON document, ``layout`` if a
    product or its prices do not have a line of their own, else ``ok``. Repeated lines count once.
    """
    marks = outline_marks(lines).groupBy("file_id", "line_no").agg(F.first("mark").alias("mark"))
    mark = F.when(F.col("mark").isNotNull(), F.struct("line_no", "mark"))
    files = marks.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first"), F.max("line_no").alias("last"),
        F.sort_array(F.collect_list(mark)).alias("marks"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                status, runs = "incomplete", []
                if r["first"] == 1 and r["last"] == r["n_lines"]:
                    status, runs = read_outline([(m["line_no"], m["mark"]) for m in r["marks"]], r["last"])
                out.append({
                    "file_id": r["file_id"], "n_lines": r["n_lines"], "status": status,
                    "runs": [dict(zip(("map", "term_type", "first", "last"), x)) for x in runs],
                })
            run_type = pa.struct([("map", pa.string()), ("term_type", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
            fields = [("file_id", pa.int64()), ("n_lines", pa.int64()), ("status", pa.string()), ("runs", pa.list_(run_type))]
            yield pa.RecordBatch.from_pylist(out, pa.schema(fields))

    runs = "array<struct<map:string, term_type:string, first:long, last:long>>"
    read = files.mapInArrow(run, f"file_id long, n_lines long, status string, runs {runs}")
    heads = lines.where("line_no = 1").groupBy("file_id").agg(
        F.max(F.struct("region_code", "snapshot_date")).alias("head"))
    return read.join(heads, "file_id", "left").select("file_id", "head.region_code", "head.snapshot_date", "n_lines", "status", "runs")


def _text(value: Any) -> str | None:
    """A JSON value as text; NULL stays NULL. Half characters become question marks."""
    if value is None:
        return None
    return (value if isinstance(value, str) else json.dumps(value)).encode("utf-8", "replace").decode()


def _member_rows(kind: str, sku: str, member: Any) -> dict[str, Any]:
    get = lambda value, key: value.get(key) if isinstance(value, dict) else None
    items = lambda value: value.items() if isinstance(value, dict) else ()
    if kind == "products":
        attributes = get(member, "attributes")
        names = ["instanceType", "operatingSystem", "tenancy"]
        values = [get(member, "productFamily"), *(get(attributes, name) for name in names)]
        return {"sku": _text(sku), "prices": None} | dict(zip(PRODUCT_COLUMNS, map(_text, values)))
    prices = [
        {"term_key": _text(term), "rate_code": _text(rate), "unit": _text(get(price, "unit")),
         "usd": _text(get(get(price, "pricePerUnit"), "USD"))}
        for term, offer in items(member) for rate, price in items(get(offer, "priceDimensions"))
    ]
    return {"sku": _text(sku), "prices": prices} | dict.fromkeys(PRODUCT_COLUMNS)


def file_members(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each product and each product's prices of the valid files, the last one where a SKU comes again in its map."""
    runs = files.where("status = 'ok'").select("file_id", "region_code", "snapshot_date", F.explode("runs").alias("run"))
    runs = runs.select("file_id", "region_code", "snapshot_date", "run.*")
    inside = F.col("line_no").between(F.col("first"), F.col("last"))
    placed = lines.select("file_id", "line_no", "line").join(runs, "file_id").where(inside).drop("first", "last")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        price = pa.struct([(name, pa.string()) for name in ("term_key", "rate_code", "unit", "usd")])
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                line = r.pop("line")
                for place, (sku, member) in enumerate(whole_members(line)[0].items()):
                    out.append(r | {"place": place} | _member_rows(r["map"], sku, member))
            kept = [f for f in batch.schema if f.name != "line"]
            added = [pa.field("place", pa.int32()), pa.field("sku", pa.string()), pa.field("prices", pa.list_(price))]
            schema = pa.schema([*kept, *added, *[pa.field(c, pa.string()) for c in PRODUCT_COLUMNS]])
            yield pa.RecordBatch.from_pylist(out, schema)

    found = placed.mapInArrow(
        run,
        "file_id long, line_no long, region_code string, snapshot_date date, map string, term_type string, place int, "
        f"sku string, prices {PRICES}, " + ", ".join(f"{c} string" for c in PRODUCT_COLUMNS),
    )
    return last_per_key(found, ["file_id", "map", "term_type", "sku"], ["line_no", "place"])


def ingest_price_lists(lines: DataFrame, target: str) -> DataFrame:
    """Write the tables ``files``, ``products`` and ``prices`` below ``target`` and return the prices.

    ``lines`` has ``file_id, line_no, region_code, snapshot_date, line``. ``files`` reports the status of each file;
    only those that are ``ok`` have products and prices. ``products`` has all products, also those without a price.
    ``prices`` has a row per price dimension with the columns of its product, which are NULL if the file has none.
    """
    spark = lines.sparkSession
    table = lambda name: f"{target.rstrip('/')}/{name}"
    file_outlines(lines).write.mode("overwrite").parquet(table("files"))
    members = cut_lineage(file_members(lines, spark.read.parquet(table("files"))), "price-list-members")
    products = members.where("map = 'products'").select("file_id", "region_code", "snapshot_date", "sku", *PRODUCT_COLUMNS)
    products.write.mode("overwrite").parquet(table("products"))
    prices = members.where("map = 'terms'").select(
        "file_id", "region_code", "snapshot_date", "term_type", "sku", F.explode("prices").alias("price"))
    prices = prices.select(*PRICE_COLUMNS[:5], "price.*").withColumn("usd", F.trim("usd").try_cast("double"))
    described = spark.read.parquet(table("products")).select("file_id", "sku", *PRODUCT_COLUMNS)
    prices.join(described, ["file_id", "sku"], "left").select(*PRICE_COLUMNS, *PRODUCT_COLUMNS).write.mode(
        "overwrite").parquet(table("prices"))
    return spark.read.parquet(table("prices"))
