"""Pareto front against a brute-force check, and snapshot-comparison properties."""

import random

from skyshelf.operators.pareto import pareto_front
from skyshelf.plans import diff
from skyshelf.sources.tables import read_catalog


def test_pareto_front_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(f"g{rng.randint(0, 2)}", f"r{i}", float(rng.randint(0, 6)), float(rng.randint(0, 6))) for i in range(80)]
    rows += [("g0", "dup1", 6.0, 6.0), ("g0", "dup2", 6.0, 6.0), ("g1", "nul", None, 3.0)]
    df = spark.createDataFrame(rows, "g string, id string, a double, b double")
    got = {r.id for r in pareto_front(df, ["g"], "a", "b").collect()}

    def dominated(r):
        if r[2] is None or r[3] is None:
            return False
        return any(o[0] == r[0] and o[2] is not None and o[3] is not None and o[2] >= r[2] and o[3] >= r[3]
                   and (o[2] > r[2] or o[3] > r[3]) for o in rows)

    assert got == {r[1] for r in rows if not dominated(r)}


def test_diff_of_identical_snapshots_is_empty(spark, sf001):
    cat = read_catalog(spark, sf001)
    latest = cat.groupBy("cloud", "region").agg({"snapshot_date": "max"}).withColumnRenamed(
        "max(snapshot_date)", "snapshot_date")
    one = cat.join(latest, ["cloud", "region", "snapshot_date"], "left_semi")
    copy = one.withColumn("snapshot_date", one["snapshot_date"] + 1)
    both = one.unionByName(copy)
    summary = diff.diff_summary(both).collect()
    assert summary and all(r.added == 0 and r.dropped == 0 and r.changed == 0 for r in summary)
    assert diff.differing_cells(both).count() == 0
