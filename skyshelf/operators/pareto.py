"""Two-measure Pareto front (skyline) per group, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pareto_front(df: DataFrame, keys: Sequence[str], a: str, b: str) -> DataFrame:
    """Rows not dominated within their group, where larger is better in both ``a`` and ``b``.

    A row is dominated when another row of the group is >= in both measures and
    > in one. Rows are first reduced to one (group, a) entry holding the best b,
    then a running maximum of b over strictly larger a finds the dominating value.
    Rows with a NULL measure neither dominate nor are dominated. Rows with equal
    pairs are all kept.
    """
    valid = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    renamed = {k: f"_k{i}" for i, k in enumerate(keys)}
    per_a = valid.groupBy(*[F.col(k).alias(renamed[k]) for k in keys], F.col(a).alias("_a")).agg(
        F.max(b).alias("_best_b_at_a"))
    w = (Window.partitionBy(*renamed.values()).orderBy(F.col("_a").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    per_a = per_a.withColumn("_best_b_above", F.max("_best_b_at_a").over(w))
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(a) == F.col("_a")]
    joined = df.join(per_a, cond, "left")
    dominated = (F.coalesce(F.col("_best_b_above") >= F.col(b), F.lit(False))
                 | F.coalesce(F.col("_best_b_at_a") > F.col(b), F.lit(False)))
    return joined.where(~dominated).select(*df.columns)
