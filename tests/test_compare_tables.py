"""Comparing tables with different columns, against plain Python over the same invented rows."""

import random

from skyshelf.plans.compare import compare_tables, describe_difference


def test_differences_match_plain_python(spark):
    rng = random.Random(9)
    row = lambda k: (k // 10, f"k{k % 10}", rng.choice([None, 1.0, 1.0000004, 1.01]), rng.choice([None, 1, 2]), rng.choice(["a", "a ", None]))
    old_rows = [row(k) for k in range(200) if k % 7] + [(None, None, 1.0, 1, "a")]
    new_rows = [row(k) for k in range(200) if k % 5] + [(None, None, 1.0, 1, "b")]
    old_schema = "b string, price double, a long, n long, t string, gone int"
    old = spark.createDataFrame([(b, c, a, d, e, 0) for a, b, c, d, e in old_rows + old_rows[:9]], old_schema)
    new = spark.createDataFrame([(*r, "x") for r in new_rows + new_rows[:9]], "a long, b string, price double, n long, t string, more string")
    new = new.withColumn("n", new["n"].cast("double"))
    sides = [{r[:2]: r[2:] for r in rows} for rows in (old_rows, new_rows)]
    want = {}
    for key in sides[0].keys() | sides[1].keys():
        x, y = (side.get(key) for side in sides)
        if x is None or y is None:
            want[key] = ("added" if x is None else "dropped", [])
            continue
        same = lambda a, b: a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= 1e-6)
        names = [c for c, a, b in sorted(zip(("price", "n", "t"), x, y), key=lambda z: z[0]) if not same(a, b)]
        if names:
            want[key] = ("changed", names)
    got = {(r.a, r.b): (r.change, r.differing) for r in compare_tables(old, new, ["a", "b"]).collect()}
    assert got == want
    swapped = {(r.a, r.b): (r.change, r.differing) for r in compare_tables(new, old, ["a", "b"]).collect()}
    other = {"added": "dropped", "dropped": "added", "changed": "changed"}
    assert swapped == {key: (other[change], names) for key, (change, names) in want.items()}
    report = describe_difference(old, new).first()
    assert (report.only_old, report.only_new, report.reordered, report.old_columns) == (["gone"], ["more"], True, 6)
