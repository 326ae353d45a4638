"""Snapshot comparison of the catalog.

For each (cloud, region) with at least two snapshot dates, the second-latest
snapshot is compared with the latest. The key is the instance name; exact
copies of a row collapse to one. Everything is one keyed join of the two sides,
so it scales with the number of scopes and needs no driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import DEFAULT_TOLERANCE, double_text, values_equal
from ..operators.ranking import top_n_per_group
from ..schema import CATALOG_COLUMNS, CATALOG_TYPES

PAIR = ["cloud", "region"]
# Columns compared between snapshots: every catalog column but the key, plus the shared flag.
COMPARED = [c for c in CATALOG_COLUMNS if c != "instance"] + ["is_shared_family"]
COMPARED_TYPES = {**CATALOG_TYPES, "is_shared_family": T.BooleanType()}
NUMERIC = {c for c in COMPARED if isinstance(COMPARED_TYPES[c], (T.DoubleType, T.LongType))}


def latest_two_dates(catalog: DataFrame) -> DataFrame:
    """(cloud, region, old_date, new_date) for pairs with at least two snapshot dates."""
    dates = catalog.select(*PAIR, "snapshot_date").distinct()
    w = Window.partitionBy(*PAIR).orderBy(F.col("snapshot_date").desc())
    ranked = dates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 2)
    return ranked.groupBy(*PAIR).agg(
        F.max(F.when(F.col("_r") == 2, F.col("snapshot_date"))).alias("old_date"),
        F.max(F.when(F.col("_r") == 1, F.col("snapshot_date"))).alias("new_date"),
    ).where(F.col("old_date").isNotNull())


def _tagged(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of the two compared snapshots of each pair, with ``_new`` telling which side they are on."""
    rows = catalog.join(pairs, PAIR).where(
        (F.col("snapshot_date") == F.col("old_date")) | (F.col("snapshot_date") == F.col("new_date")))
    return rows.withColumn("_new", F.col("snapshot_date") == F.col("new_date"))


def aligned(catalog: DataFrame, columns: Sequence[str] = COMPARED) -> DataFrame:
    """Old and new values of every key of each compared pair, side by side, in one aggregate.

    Per (cloud, region, instance), one grouped pass takes the first row of each
    side (repeated rows of a key are copies, so any one stands for all); a key
    on one side only has NULL for the other side. No join of the two sides and
    no separate de-duplication shuffle are needed. ``o_rows`` and ``n_rows``
    count the rows of the key on each side. Only ``columns`` are compared and read.
    """
    tagged = _tagged(catalog, latest_two_dates(catalog))
    row = F.struct(F.lit(True).alias("present"), *[F.col(c) for c in columns])
    sides = tagged.groupBy(*PAIR, "old_date", "new_date", "instance").agg(
        F.count_if(~F.col("_new")).alias("o_rows"), F.count_if(F.col("_new")).alias("n_rows"),
        F.first(F.when(~F.col("_new"), row), ignorenulls=True).alias("_o"),
        F.first(F.when(F.col("_new"), row), ignorenulls=True).alias("_n"))
    return sides.select(
        *PAIR, "old_date", "new_date", "instance", "o_rows", "n_rows",
        *[F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in "on" for c in ("present", *columns)])


def _cell_equal(c: str, tol: float):
    return values_equal(F.col(f"o_{c}"), F.col(f"n_{c}"), c in NUMERIC, tol)


def diff_keys(catalog: DataFrame) -> DataFrame:
    a = aligned(catalog, []).where(F.col("o_present").isNull() | F.col("n_present").isNull())
    return a.select(*PAIR, "instance",
                    F.when(F.col("o_present").isNull(), F.lit("added")).otherwise(F.lit("dropped")).alias("change"))


def diff_summary(catalog: DataFrame, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    shared = F.col("o_present").isNotNull() & F.col("n_present").isNotNull()
    all_equal = F.lit(True)
    for c in COMPARED:
        all_equal = all_equal & _cell_equal(c, tol)
    return aligned(catalog).groupBy(*PAIR, "old_date", "new_date").agg(
        F.sum("o_rows").alias("old_rows"), F.sum("n_rows").alias("new_rows"),
        F.count_if(F.col("o_present").isNull()).alias("added"),
        F.count_if(F.col("n_present").isNull()).alias("dropped"),
        F.count_if(shared & ~all_equal).alias("changed"),
        F.count_if(shared & all_equal).alias("unchanged"))


def _render(c: str, prefix: str):
    """Values as text: doubles in shortest round-trip form, booleans true/false, dates ISO."""
    value = F.col(f"{prefix}{c}")
    if isinstance(COMPARED_TYPES[c], T.DoubleType):
        return double_text(value)
    return value.cast("string")


def differing_cells(catalog: DataFrame, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    """One row per shared key and compared column whose values differ, with both values as text."""
    a = aligned(catalog).where(F.col("o_present").isNotNull() & F.col("n_present").isNotNull())
    cells = F.array(*[
        F.when(~_cell_equal(c, tol), F.struct(F.lit(c).alias("column_name"),
                                             _render(c, "o_").alias("old_value"),
                                             _render(c, "n_").alias("new_value")))
        for c in COMPARED])
    return a.select(*PAIR, "instance", F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("d")).select(
        *PAIR, "instance", "d.column_name", "d.old_value", "d.new_value")


def diff_values(catalog: DataFrame, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    cells = differing_cells(catalog, tol)
    return cells.groupBy(*PAIR, "column_name").agg(F.count(F.lit(1)).alias("differing"))


def diff_examples(catalog: DataFrame, n: int = 5, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    cells = differing_cells(catalog, tol)
    top = top_n_per_group(cells, PAIR + ["column_name"], [F.col("instance").asc()], n, "ordinal")
    return top.select(*PAIR, "column_name", F.col("ordinal").cast("int"), "instance", "old_value", "new_value")


def price_change_history(catalog: DataFrame, tol: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Every price change of an instance between consecutive snapshots in which it appears."""
    key = ["cloud", "region", "instance"]
    rows = catalog.select(*key, "snapshot_date", "price_hour").dropDuplicates(key + ["snapshot_date"])
    w = Window.partitionBy(*key).orderBy("snapshot_date")
    rows = (rows.withColumn("prev_date", F.lag("snapshot_date").over(w))
            .withColumn("prev_price", F.lag("price_hour").over(w)))
    changed = rows.where(F.col("prev_date").isNotNull() & ~values_equal("prev_price", "price_hour", True, tol))
    rel = F.try_divide(F.col("price_hour") - F.col("prev_price"), F.nullif(F.col("prev_price"), F.lit(0.0)))
    return changed.select(*key, "snapshot_date", "prev_date", "prev_price", "price_hour",
                          rel.alias("relative_change"))


def instance_lifecycle(catalog: DataFrame) -> DataFrame:
    """First and last snapshot of each instance in its (cloud, region) and the snapshots it missed."""
    dates = catalog.select(*PAIR, "snapshot_date").distinct()
    w = Window.partitionBy(*PAIR).orderBy("snapshot_date")
    indexed = dates.withColumn("_idx", F.row_number().over(w)).withColumn(
        "_latest", F.max("snapshot_date").over(Window.partitionBy(*PAIR)))
    seen = catalog.select(*PAIR, "instance", "snapshot_date").distinct().groupBy(*PAIR, "instance").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("seen"))
    first = indexed.select(*PAIR, F.col("snapshot_date").alias("first_seen"), F.col("_idx").alias("_i1"))
    last = indexed.select(*PAIR, F.col("snapshot_date").alias("last_seen"), F.col("_idx").alias("_i2"), "_latest")
    out = seen.join(first, PAIR + ["first_seen"]).join(last, PAIR + ["last_seen"])
    return out.select(*PAIR, "instance", "first_seen", "last_seen", "seen",
                      (F.col("_i2") - F.col("_i1") + 1 - F.col("seen")).cast("long").alias("gaps"),
                      (F.col("last_seen") == F.col("_latest")).alias("still_listed"))


# Snapshot comparison in plain SQL over the stored catalog table, for cross-checking the DataFrame plans.
def _sql_differs(c: str) -> str:
    if c in NUMERIC:
        return (f"NOT ((o.{c} IS NULL AND n.{c} IS NULL) OR "
                f"(o.{c} IS NOT NULL AND n.{c} IS NOT NULL AND abs(o.{c} - n.{c}) <= {DEFAULT_TOLERANCE}))")
    return f"o.{c} IS DISTINCT FROM n.{c}"


def _render_sql(c: str, side: str) -> str:
    return f"CAST({side}.{c} AS VARCHAR)"


_CELLS_SQL = ", ".join(
    f"CASE WHEN {_sql_differs(c)} THEN struct_pack(column_name := '{c}', old_value := {_render_sql(c, 'o')}, "
    f"new_value := {_render_sql(c, 'n')}) END" for c in COMPARED)

_SIDES_SQL = f"""
dates AS (SELECT DISTINCT cloud, region, snapshot_date FROM instance_catalog),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cloud, region ORDER BY snapshot_date DESC) AS r FROM dates),
pairs AS (
  SELECT cloud, region, max(CASE WHEN r = 2 THEN snapshot_date END) AS old_date,
         max(CASE WHEN r = 1 THEN snapshot_date END) AS new_date
  FROM ranked WHERE r <= 2 GROUP BY cloud, region HAVING max(CASE WHEN r = 2 THEN snapshot_date END) IS NOT NULL),
old AS (
  SELECT DISTINCT ON (c.cloud, c.region, c.instance) c.* FROM instance_catalog c
  JOIN pairs p ON c.cloud = p.cloud AND c.region = p.region AND c.snapshot_date = p.old_date),
new AS (
  SELECT DISTINCT ON (c.cloud, c.region, c.instance) c.* FROM instance_catalog c
  JOIN pairs p ON c.cloud = p.cloud AND c.region = p.region AND c.snapshot_date = p.new_date),
shared AS (
  SELECT o.cloud, o.region, o.instance, [{_CELLS_SQL}] AS cells
  FROM old o JOIN new n ON o.cloud = n.cloud AND o.region = n.region AND o.instance = n.instance)
"""

DIFF_KEYS_SQL = f"""
WITH {_SIDES_SQL}
SELECT coalesce(o.cloud, n.cloud) AS cloud, coalesce(o.region, n.region) AS region,
       coalesce(o.instance, n.instance) AS instance, CASE WHEN o.instance IS NULL THEN 'added' ELSE 'dropped' END AS change
FROM old o FULL JOIN new n ON o.cloud = n.cloud AND o.region = n.region AND o.instance = n.instance
WHERE o.instance IS NULL OR n.instance IS NULL
"""

DIFF_VALUES_SQL = f"""
WITH {_SIDES_SQL},
cells AS (SELECT cloud, region, instance, unnest(list_filter(cells, lambda x: x IS NOT NULL)) AS d FROM shared)
SELECT cloud, region, d.column_name AS column_name, count(*) AS differing FROM cells
GROUP BY cloud, region, d.column_name
"""

DIFF_SUMMARY_SQL = f"""
WITH {_SIDES_SQL},
counts AS (
  SELECT p.cloud, p.region, count(*) FILTER (WHERE c.snapshot_date = p.old_date) AS old_rows,
         count(*) FILTER (WHERE c.snapshot_date = p.new_date) AS new_rows
  FROM pairs p JOIN instance_catalog c ON c.cloud = p.cloud AND c.region = p.region GROUP BY p.cloud, p.region),
keys AS (
  SELECT coalesce(o.cloud, n.cloud) AS cloud, coalesce(o.region, n.region) AS region,
         count(*) FILTER (WHERE o.instance IS NULL) AS added, count(*) FILTER (WHERE n.instance IS NULL) AS dropped
  FROM old o FULL JOIN new n ON o.cloud = n.cloud AND o.region = n.region AND o.instance = n.instance
  GROUP BY coalesce(o.cloud, n.cloud), coalesce(o.region, n.region)),
changes AS (
  SELECT cloud, region, count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0) AS changed,
         count(*) FILTER (WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) = 0) AS unchanged
  FROM shared GROUP BY cloud, region)
SELECT p.cloud, p.region, p.old_date, p.new_date, c.old_rows, c.new_rows, coalesce(k.added, 0) AS added,
       coalesce(k.dropped, 0) AS dropped, coalesce(ch.changed, 0) AS changed, coalesce(ch.unchanged, 0) AS unchanged
FROM pairs p JOIN counts c ON p.cloud = c.cloud AND p.region = c.region
LEFT JOIN keys k ON p.cloud = k.cloud AND p.region = k.region
LEFT JOIN changes ch ON p.cloud = ch.cloud AND p.region = ch.region
"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH listed AS (SELECT DISTINCT cloud, region, instance, snapshot_date, price_hour FROM instance_catalog),
lagged AS (
  SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(price_hour) OVER w AS prev_price FROM listed
  WINDOW w AS (PARTITION BY cloud, region, instance ORDER BY snapshot_date))
SELECT cloud, region, instance, snapshot_date, prev_date, prev_price, price_hour,
       (price_hour - prev_price) / nullif(prev_price, 0) AS relative_change
FROM lagged
WHERE prev_date IS NOT NULL AND NOT ((prev_price IS NULL AND price_hour IS NULL)
      OR (prev_price IS NOT NULL AND price_hour IS NOT NULL AND abs(prev_price - price_hour) <= {DEFAULT_TOLERANCE}))
"""

INSTANCE_LIFECYCLE_SQL = """
WITH dates AS (SELECT DISTINCT cloud, region, snapshot_date FROM instance_catalog),
listed AS (SELECT DISTINCT cloud, region, instance, snapshot_date FROM instance_catalog),
spans AS (
  SELECT cloud, region, instance, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
         count(*) AS seen
  FROM listed GROUP BY cloud, region, instance)
SELECT s.cloud, s.region, s.instance, s.first_seen, s.last_seen, s.seen,
       (SELECT count(*) FROM dates d WHERE d.cloud = s.cloud AND d.region = s.region
          AND d.snapshot_date BETWEEN s.first_seen AND s.last_seen) - s.seen AS gaps,
       s.last_seen = (SELECT max(d.snapshot_date) FROM dates d WHERE d.cloud = s.cloud AND d.region = s.region)
         AS still_listed
FROM spans s
"""

DIFF_EXAMPLES_SQL = f"""
WITH {_SIDES_SQL},
cells AS (SELECT cloud, region, instance, unnest(list_filter(cells, lambda x: x IS NOT NULL)) AS d FROM shared)
SELECT cloud, region, d.column_name AS column_name,
       CAST(row_number() OVER (PARTITION BY cloud, region, d.column_name ORDER BY instance) AS INTEGER) AS ordinal,
       instance, d.old_value AS old_value, d.new_value AS new_value
FROM cells QUALIFY ordinal <= 5
"""
