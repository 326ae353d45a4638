"""Texts with very many secrets, all of them made up."""

import random
import re

from skyshelf.llm import secret_spans


def test_places_in_a_text_with_very_many_matches(spark):
    rng = random.Random(3)
    text = "".join(f"secret: {rng.getrandbits(64):016x}xyz{' ' * rng.randrange(1, 4)}é " for _ in range(20000))
    spans = secret_spans.with_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    want = [(m.start(), m.end(), 0) for m in re.finditer(r"secret: [0-9a-z]+", text)]
    want += [(m.start(), m.end(), 2) for m in re.finditer(r"[0-9a-f]{16,}", text)]
    assert [(s.start, s.end, s.kind) for s in spans] == sorted(want)


def test_private_characters_hide_no_secret(spark):
    rng = random.Random(4)
    letters = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz23456789"
    value = "".join(rng.choice(letters) for _ in range(60))
    rows = [(1, f"see {value} here"), (2, f"see {value} here")]
    found = secret_spans.with_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [[(s.start, s.end, s.kind) for s in r.spans] for r in sorted(found)] == [[(4, 64, 3)]] * 2
