"""What an instance should cost by its hardware, judged by all others of its cloud, region and snapshot."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .views import comparable_predicate

SCOPE = ["cloud", "region", "snapshot_date"]
#: What explains the logarithm of a price; a missing disk or bandwidth counts as none.
FACTORS = {
    "net": "ln(1 + coalesce(net_gbitps, 0))",
    "ram": "ln(ram_gib)",
    "storage": "ln(1 + coalesce(storage_gb, 0))",
    "vcpus": "ln(vcpus)",
}
#: Factors of which a mixture varies by less than this share of their own variance always move together.
SAME = 1e-10


def _weights(scopes: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least-squares weights of the factors for scopes given by the factors' covariances, one row each."""
    names = list(FACTORS)
    for rows in scopes:
        among = np.stack([np.stack([rows[f"{min(a, b)}_{max(a, b)}"] for b in names], 1) for a in names], 1)
        price = np.stack([rows[f"price_{a}"] for a in names], 1)
        spread = np.sqrt(np.einsum("kii->ki", among))
        scale = np.divide(1, spread, out=np.zeros_like(spread), where=spread > 1e-9)
        inverse = np.linalg.pinv(among * scale[:, :, None] * scale[:, None, :], rcond=SAME, hermitian=True)
        found = np.einsum("kij,kj->ki", inverse, price * scale) * scale
        means = rows[[*SCOPE, "mean_price", *(f"mean_{name}" for name in names)]]
        yield means.assign(**{f"weight_{name}": found[:, k] for k, name in enumerate(names)})


def expected_price(catalog: DataFrame) -> DataFrame:
    """``expected_hour`` and ``ratio``, the price by the expected one, of every comparable instance with a price.

    In each scope the logarithm of the price is explained by a constant and the weighted ``FACTORS``, with the smallest sum
    of squared differences. Only sums over a scope are gathered, so a scope may have any size. Repeated rows count once.
    """
    rows = catalog.where(comparable_predicate()).where("price_hour > 0 and vcpus > 0 and ram_gib > 0")
    rows = rows.dropDuplicates([*SCOPE, "instance"]).select(*SCOPE, "instance", "price_hour", *(F.expr(x).alias(f"f_{name}") for name, x in FACTORS.items()))
    price, names = F.ln("price_hour"), list(FACTORS)
    scopes = rows.groupBy(*SCOPE).agg(
        F.avg(price).alias("mean_price"),
        *(F.avg(f"f_{a}").alias(f"mean_{a}") for a in names),
        *(F.covar_pop(price, F.col(f"f_{a}")).alias(f"price_{a}") for a in names),
        *(F.covar_pop(f"f_{a}", f"f_{b}").alias(f"{a}_{b}") for a in names for b in names if a <= b),
    )
    fields = ", ".join(f"weight_{name} double, mean_{name} double" for name in FACTORS)
    weights = scopes.mapInPandas(_weights, f"cloud string, region string, snapshot_date date, mean_price double, {fields}")
    expected = F.col("mean_price")
    for name in FACTORS:
        expected += F.col(f"weight_{name}") * (F.col(f"f_{name}") - F.col(f"mean_{name}"))
    return rows.join(weights, SCOPE).select(
        *SCOPE, "instance", "price_hour", F.exp(expected).alias("expected_hour"), (F.col("price_hour") / F.exp(expected)).alias("ratio")
    )
