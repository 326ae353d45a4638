"""Reading a bulk price-list file written for the test (made up, in the public file layout)."""

import json
import os

from skyshelf.providers.aws import on_demand_prices
from skyshelf.sources.price_list import read_price_list


def _product(sku, itype, os_name="Linux"):
    return {"sku": sku, "productFamily": "Compute Instance", "attributes": {
        "instanceType": itype, "operatingSystem": os_name, "tenancy": "Shared",
        "licenseModel": "No License required", "preInstalledSw": "NA", "capacitystatus": "Used",
        "marketoption": "OnDemand", "instanceFamily": "General purpose", "currentGeneration": "Yes",
        "vcpu": "2", "memory": "8 GiB", "physicalProcessor": "Intel Xeon"}}


def _term(sku, usd_values):
    dims = {f"{sku}.T.{i}": {"rateCode": f"{sku}.T.{i}", "unit": "Hrs", "pricePerUnit": {"USD": v}}
            for i, v in enumerate(usd_values)}
    return {f"{sku}.T": {"offerTermCode": "T", "sku": sku, "priceDimensions": dims}}


def test_price_list_flattens_and_prices(spark, tmp_path):
    doc = {
        "offerCode": "Compute",
        "products": {"A1": _product("A1", "m5.large"), "W1": _product("W1", "m5.large", "Windows"),
                     "B1": _product("B1", "c5.large"), "B2": _product("B2", "c5.large")},
        "terms": {"OnDemand": {"A1": _term("A1", ["0.0960000000", None]), "W1": _term("W1", ["0.19"]),
                               "B1": _term("B1", ["0.085"]), "B2": _term("B2", ["0.0", "0.0850"])},
                  "Reserved": {"A1": _term("A1", ["500"])}},
    }
    path = os.path.join(str(tmp_path), "price-list.json")
    with open(path, "w") as f:
        json.dump(doc, f, indent=1)
    products, terms = read_price_list(spark, path, "us-east-1", "2025-01-01")
    assert [r.sku for r in products.orderBy("file_pos").collect()] == ["A1", "W1", "B1", "B2"]
    assert terms.count() == 7
    prices = {r.instance_type: (r.sku, r.price_hour) for r in on_demand_prices(products, terms).collect()}
    # B2 is listed after B1, so it wins for c5.large; its last dimension with a USD value is 0.085.
    assert prices == {"m5.large": ("A1", 0.096), "c5.large": ("B2", 0.085)}
