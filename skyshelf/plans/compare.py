"""Comparison of two tables by key, though their columns may differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import DEFAULT_TOLERANCE


def _same(a: Column, b: Column, types: tuple[T.DataType, T.DataType], tolerance: float) -> Column:
    """Whether two values are equal; numbers may be ``tolerance`` apart, and whole numbers are compared exactly."""
    if not all(isinstance(t, T.NumericType) for t in types) or all(isinstance(t, T.IntegralType) for t in types):
        return a.eqNullSafe(b)
    close = F.abs(a.cast("double") - b.cast("double")) <= F.lit(tolerance)
    return a.eqNullSafe(b) | F.coalesce(close, F.lit(False))


def compare_tables(old: DataFrame, new: DataFrame, key: Sequence[str], tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per key that differs: the key, ``change`` and ``differing``.

    ``change`` is ``dropped`` if only ``old`` has the key, ``added`` if only ``new`` has it, else ``changed``. Then
    ``differing`` lists the shared columns whose values differ, in alphabetical order. Columns are matched by name.
    NULL equals NULL alone, also in the key. Of several rows with one key the greatest counts. Both tables are put
    beside each other in one grouped pass, which each task begins on its own rows.
    """
    types = [{f.name: f.dataType for f in table.schema.fields} for table in (old, new)]
    shared = sorted((types[0].keys() & types[1].keys()) - set(key))
    rows = [F.struct(F.lit(True).alias("-"), *[F.col(c) for c in shared]) for _ in range(2)]
    kinds = [table.select(row).schema[0].dataType for table, row in zip((old, new), rows)]
    none = [F.lit(None).cast(kind) for kind in kinds]
    both = old.select(*key, rows[0].alias("o"), none[1].alias("n")).union(new.select(*key, none[0].alias("o"), rows[1].alias("n")))
    both = both.groupBy(*key).agg(F.max("o").alias("o"), F.max("n").alias("n"))
    change = F.when(F.col("n").isNull(), "dropped").when(F.col("o").isNull(), "added").otherwise("changed")
    differing = [F.when(~_same(F.col("o")[c], F.col("n")[c], (types[0][c], types[1][c]), tolerance), F.lit(c)) for c in shared]
    listed = F.array_compact(F.array(*differing)) if differing else F.array()
    listed = F.when(change == "changed", listed).otherwise(F.array()).cast("array<string>")
    return both.select(*key, change.alias("change"), listed.alias("differing")).where(
        (F.col("change") != "changed") | (F.size("differing") > 0))


def describe_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row on the tables as such: rows, columns, columns that only one has, and whether shared ones changed order."""
    shared = [[c for c in a.columns if c in b.columns] for a, b in ((old, new), (new, old))]
    only = [[c for c in a.columns if c not in b.columns] for a, b in ((old, new), (new, old))]
    row = (old.count(), new.count(), len(old.columns), len(new.columns), *only, shared[0] != shared[1])
    return old.sparkSession.createDataFrame([row], (
        "old_rows long, new_rows long, old_columns int, new_columns int, only_old array<string>, only_new array<string>, "
        "reordered boolean"))
