"""Choosing the best available source of a record set per key.

Inputs often come from several sources of different trust: an explicit
override, a landed page, a frozen fallback. Each candidate row carries a
priority (lower is better); per key, every row of the best priority present is
kept and the other sources are dropped. A source with no rows for a key simply
does not compete, so a missing source is never an error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..providers.common import last_per_key


def best_available(candidates: DataFrame, keys: Sequence[str], priority: str = "priority",
                   latest: Sequence[str] = ()) -> DataFrame:
    """Rows of ``candidates`` whose ``priority`` is the lowest present for their key.

    The best priority per key is a partial aggregate; a semi join then keeps
    the matching rows, so no key's rows are gathered into one task. With
    ``latest``, only the row that is greatest in these columns is kept per key,
    which takes one aggregate and reads the candidates once.
    """
    if latest:
        return last_per_key(candidates, keys, [-F.col(priority), *latest])
    renamed = {k: f"_k{i}" for i, k in enumerate(keys)}
    best = candidates.groupBy(*[F.col(k).alias(renamed[k]) for k in keys]).agg(F.min(priority).alias("_best"))
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys] + [F.col(priority) == F.col("_best")]
    return candidates.join(best, cond, "left_semi")
