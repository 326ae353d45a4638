"""Shared operators against brute-force Python on random rows (with repeated and NULL keys)."""

import random

from pyspark.sql import functions as F

from skyshelf.operators.ranking import top_n_per_group
from skyshelf.providers.common import family_flag, first_per_key, last_per_key


def _rows(seed, n=300):
    rng = random.Random(seed)
    keys = ["a", "b", "c", None]
    return [(rng.choice(keys), rng.randint(0, 3), i, rng.random() < 0.3 if rng.random() < 0.9 else None,
             f"v{rng.randint(0, 9)}") for i in range(n)]


SCHEMA = "k string, g int, pos int, flag boolean, payload string"


def test_last_and_first_per_key(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, SCHEMA)
    got_last = {(r.k, r.g): (r.pos, r.payload) for r in last_per_key(df, ["k", "g"], ["pos"]).collect()}
    got_first = {(r.k, r.g): (r.pos, r.payload) for r in first_per_key(df, ["k", "g"], ["pos"]).collect()}
    want_last, want_first = {}, {}
    for k, g, pos, _, payload in sorted(rows, key=lambda r: r[2]):
        want_last[(k, g)] = (pos, payload)
        want_first.setdefault((k, g), (pos, payload))
    assert got_last == want_last and got_first == want_first


def test_family_flag_is_any_per_group_with_null_keys(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.pos: r.is_shared_family for r in family_flag(df, ["k"], "flag").collect()}
    groups = {}
    for k, _, _, flag, _ in rows:
        groups[k] = groups.get(k, False) or bool(flag)
    assert out == {pos: groups[k] for k, _, pos, _, _ in rows}


def test_top_n_per_group(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.k, r.rank, r.pos) for r in top_n_per_group(df, ["k"], [F.col("pos").desc()], 3).collect()),
                 key=repr)
    want = []
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: -r[2])[:3]
        want += [(key, i + 1, r[2]) for i, r in enumerate(members)]
    assert got == sorted(want, key=repr)
