"""Finding the best offer that meets several minimum needs at once.

An offer is of no use if a better one has at least as much of everything. What remains of a group is short, and it is
kept as one array in order of preference: a need takes the first entry that fits. So needs are joined with one row per
group and not with all offers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def useful_offers(offers: DataFrame, group: Sequence[str], order: Sequence[str], same: Sequence[str],
                  most: Sequence[str]) -> DataFrame:
    """The offers of each group that no other offer makes useless.

    That other one comes before in ``order``, equals it in the columns ``same`` and has no less in any of ``most``. A
    NULL is less than any number, and equals NULL. Of offers that are equal in all of this one stays. A group must fit
    into a task.
    """

    def keep(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(list(order), ignore_index=True)
        kinds = rows.groupby(list(same), dropna=False, sort=False).ngroup().to_numpy()
        values = rows[list(most)].astype("float64").fillna(-np.inf).to_numpy()
        kept = np.zeros(len(rows), bool)
        for kind in np.unique(kinds):
            best = np.zeros((0, values.shape[1]))
            for k in np.flatnonzero(kinds == kind):
                if not (best >= values[k]).all(axis=1).any():
                    kept[k] = True
                    best = np.vstack([best[~(values[k] >= best).all(axis=1)], values[k]])
        return rows[kept]

    return offers.groupBy(*group).applyInPandas(keep, offers.schema)


def in_order(offers: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per group with its ``offers``, an array of structs in the given order."""
    rest = [c for c in offers.columns if c not in (*group, *order)]
    return offers.groupBy(*group).agg(F.sort_array(F.collect_list(F.struct(*order, *rest))).alias("offers"))


def first_fitting(offers: Column, needs: dict[str, Column]) -> Column:
    """The first struct of an array that has at least as much as needed of each field; a NULL need asks for nothing."""

    def fits(offer: Column) -> Column:
        rules = [need.isNull() | F.coalesce(offer[field] >= need, F.lit(False)) for field, need in needs.items()]
        return F.forall(F.array(*rules), lambda rule: rule)

    return F.get(F.filter(offers, fits), 0)
