"""Shared pieces of the provider builds: the 27-column conform step and last-wins picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import col
from ..schema import CATALOG_FIELDS

# Number of decimals kept on converted prices.
PRICE_DIGITS = 6


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (compared left to right).

    Runs as a partial aggregate of ``max_by`` over a struct of the whole row, so
    a hot key is reduced on the map side and never gathered into one task.
    """
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    best = F.max_by(F.struct(*[F.col(c) for c in others]), order_struct).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row that is smallest in ``order``."""
    others = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[col(c).alias(f"_o{i}") for i, c in enumerate(order)])
    best = F.min_by(F.struct(*[F.col(c) for c in others]), order_struct).alias("_row")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def to_catalog(df: DataFrame, cloud: str, region: str | Column = "region",
               snapshot_date: str | Column = "snapshot_date",
               shared: str | Column | None = None) -> DataFrame:
    """Conform provider rows to the stored catalog layout.

    Missing catalog columns become typed NULLs, present ones are cast to their
    catalog type, and the scope and shared-family flag are added in front and
    at the end.
    """
    present = set(df.columns)
    cols = [F.lit(cloud).alias("cloud"), col(region).cast("string").alias("region"),
            col(snapshot_date).cast("date").alias("snapshot_date")]
    for name, dtype in CATALOG_FIELDS:
        value = F.col(name) if name in present else F.lit(None)
        cols.append(value.cast(dtype).alias(name))
    flag = F.lit(False) if shared is None else F.coalesce(col(shared), F.lit(False))
    cols.append(flag.alias("is_shared_family"))
    return df.select(*cols)


def family_flag(df: DataFrame, keys: Sequence[str], flag: str, out: str = "is_shared_family") -> DataFrame:
    """Add ``out``: true when any row of the same ``keys`` group has ``flag`` true (NULL is false).

    The flag is reduced per group with a partial aggregate and joined back
    NULL-safely, so a hot family is never gathered into one task.
    """
    renamed = {k: f"_g{i}" for i, k in enumerate(keys)}
    groups = df.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(
        F.bool_or(F.coalesce(F.col(flag), F.lit(False))).alias(out))
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    return df.join(groups, cond, "left").drop(*renamed.values())
