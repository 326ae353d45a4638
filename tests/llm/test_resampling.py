"""Resampling towards a target collection, compared with plain Python over the same invented rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from skyshelf.llm import resampling

SCHEMA = "doc_id long, text string, weight string, _id int, row_number int"


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(80)] + ["The", "ÉCOLE", "x.y", "a-b", "Z9", "漢字"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(0, 60))) for _ in range(300)]
    texts += [None, "", "...", "one", texts[0], texts[0], " ".join(["same"] * 50)]
    return [(k, t, "own", k, k) for k, t in enumerate(texts)] + [(None, texts[1], "own", 0, 0), (5, texts[5], "own", 5, 5)]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def brute_force(rows, target, percent):
    found = [(r[0], *features(r[1])) for r in rows]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    out = []
    for doc_id, n_words, runs in found:
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, n_words, len(runs), weight, score, None])
    ranked = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0]))
    for k, row in enumerate(ranked[: percent * len(ranked) // 100]):
        row[5] = k + 1
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("percent", [0, 5, 37, 100])
def test_sample_matches_plain_python(spark, percent):
    rows = made_up_rows()
    target = ["w1 w2 w3 the w4", "W5 w6", None, "école 漢字 w7"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert got.columns == ["doc_id", "text", "_id", "row_number", *resampling.COLUMNS]
    got = got.select("doc_id", *resampling.COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows, target, percent)


def test_pieces_of_a_long_text_give_the_same_runs(monkeypatch):
    text = " ".join(f"word{k % 97}é" for k in range(3000)).encode() + b"x" * 500
    whole = sorted(b for _, found in resampling.text_buckets(text) for b in found)
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    parts = list(resampling.text_buckets(text))
    assert len(parts) > 100 and sorted(b for _, found in parts for b in found) == whole
    assert sum(n for n, _ in parts) == 3000


@pytest.mark.parametrize("few", [0, 10])
def test_selection_finds_every_key_among_ties(spark, few):
    rng = random.Random(4)
    keys = [(rng.randrange(-5, 5), rng.randrange(6)) for _ in range(200)] + [(1, 1)] * 60
    table = spark.createDataFrame(keys, "a long, b long").repartition(6).cache()
    for n in (1, 130, 260):
        assert resampling.nth_key(table, n, few) == sorted(keys)[n - 1]


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(empty, empty, 5).collect() == []
