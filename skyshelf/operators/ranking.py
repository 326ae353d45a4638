"""Per-group ranking operators.

Top-n per group is written as ``row_number() <= n`` over a window; Spark plans
that as a WindowGroupLimit that already trims each group to n rows on the map
side, so a hot group never ships more than n rows per task to the shuffle.
Single-winner picks use ``min`` over a struct, which is a partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import col


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order`` and number them from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def pick_min(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
             payload: Sequence[str]) -> DataFrame:
    """One row per group: the payload of the row that is smallest in ``order``.

    ``order`` fields are compared left to right; callers put their tie-breakers
    last. NULL ordering fields sort first, so callers filter them out first.
    """
    order_cols = [col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    best = F.min(F.struct(*order_cols, *[F.col(p) for p in payload])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def family_representatives(df: DataFrame, group_keys: Sequence[str], price: str | Column = "price_hour",
                           threshold: float = 1.1) -> DataFrame:
    """One representative row per group: the largest, or the second largest when it is a better deal.

    Rows are ranked by vcpus descending, then price ascending, then instance
    ascending. With v = net_gbitps / price (NULL when either is NULL or the price
    is 0), rank 2 wins when v(rank 2) / v(rank 1) > threshold; any NULL keeps rank 1.
    """
    price_c = col(price)
    ranked = df.withColumn("_price", price_c.cast("double"))
    w = Window.partitionBy(*group_keys).orderBy(
        F.col("vcpus").desc_nulls_last(), F.col("_price").asc_nulls_last(), F.col("instance").asc_nulls_last())
    ranked = ranked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    ranked = ranked.withColumn(
        "_v", F.try_divide(F.col("net_gbitps").cast("double"), F.nullif(F.col("_price"), F.lit(0.0))))
    g = Window.partitionBy(*group_keys)
    v1 = F.max(F.when(F.col("_rn") == 1, F.col("_v"))).over(g)
    v2 = F.max(F.when(F.col("_rn") == 2, F.col("_v"))).over(g)
    # v1 = 0 with v2 > 0 is an infinite ratio, which beats any threshold.
    second_wins = F.coalesce(
        F.when(v1 == 0, v2 > 0).otherwise(F.try_divide(v2, v1) > F.lit(threshold)), F.lit(False))
    chosen = F.when(second_wins, F.lit(2)).otherwise(F.lit(1))
    return (ranked.withColumn("_pick", chosen)
            .where(F.col("_rn") == F.col("_pick"))
            .drop("_rn", "_v", "_pick", "_price"))
