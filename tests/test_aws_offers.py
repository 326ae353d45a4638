"""Reserved offers and hardware coverage of the AWS price list, on rows made up for the test."""

from datetime import date

import pytest

from skyshelf.providers import aws

D = date(2025, 1, 1)
TERMS = ("sku string, snapshot_date date, region_code string, file_pos long, term_type string, offer_term_code string, "
         "unit string, description string, price_per_unit struct<USD:string, CNY:string>")
PRODUCTS = "sku string, snapshot_date date, region_code string, file_pos long, instance_type string, operating_system string"


def test_offers_are_put_together_from_their_parts(spark):
    term = lambda pos, sku, kind, offer, unit, usd, text="": (sku, D, "r", pos, kind, offer, unit, text, (usd, None))
    terms = spark.createDataFrame([
        term(0, "A", "OnDemand", "X", "Hrs", "0.5"), term(1, "A", "OnDemand", "Y", "Hrs", "1.0"), term(2, "A", "OnDemand", "Y", "Hrs", None),
        term(3, "A", "Reserved", "P1", "Hrs", "0.9", "old, 1 year term"), term(4, "A", "Reserved", "P1", "Hrs", "0.25", "3 year term"),
        term(5, "A", "Reserved", "P1", "Quantity", "13140", "Upfront Fee"), term(6, "A", "Reserved", "P1", "Hrs", None, "no number year term"),
        term(7, "A", "Reserved", "P2", "Quantity", "4380", "1 year term"), term(8, "A", "Reserved", "P3", "Hrs", "0.1", "0 year term"),
        term(9, "A", "Reserved", "P4", "Hrs", None, "1 year term"), term(10, "A", "Reserved", None, "Hrs", "0.1", "1 year term"),
        term(11, "B", "Reserved", "P1", "Hrs", "0.1", "1 year term"),
        term(12, "C", "OnDemand", "Y", "Hrs", "0.0"), term(13, "C", "Reserved", "P1", "Hrs", "0.1", "1 year term"),
    ], TERMS)
    products = spark.createDataFrame([("A", D, "r", 0, "old", "Linux"), ("A", D, "r", 1, "m5.large", "SUSE")], PRODUCTS)
    got = {(r.sku, r.offer_term_code): r for r in aws.reserved_savings(products, terms).collect()}
    assert set(got) == {("A", "P1"), ("A", "P2"), ("C", "P1")}
    first = got["A", "P1"]
    assert (first.instance_type, first.operating_system, first.years, first.on_demand_hour) == ("m5.large", "SUSE", 3, 1.0)
    # 0.25 an hour and 13140 over 3 years of 8760 hours
    assert first.reserved_hour == pytest.approx(0.75) and first.saving == pytest.approx(0.25)
    assert got["A", "P2"].saving == pytest.approx(0.5)
    assert got["C", "P1"].saving is None and got["C", "P1"].instance_type is None


def test_coverage_counts_types_by_source(spark):
    rows = [("r", D, "b", "api"), ("r", D, "a", "price_list"), ("r", D, "z", "retired"), ("r", D, "c", "price_list"), ("s", D, "a", "api")]
    records = spark.createDataFrame(rows, "region_code string, snapshot_date date, instance_type string, hardware_source string")
    assert sorted(map(tuple, aws.hardware_coverage(records).collect())) == [
        ("r", D, 4, 1, 1, 2, ["z"], ["a", "c"]), ("s", D, 1, 1, 0, 0, [], [])]
