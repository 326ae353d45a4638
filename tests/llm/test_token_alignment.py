"""Aligned tokens of invented texts, compared with plain Python over the libraries' own tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyshelf.llm import sentence_pieces, token_alignment


def made_up_texts():
    rng = random.Random(2)
    words = ["the", "Haus", "ñandú", "can't", "漢字", "\n", "2024", "...", "🙂", "unbelievable", "  ", "<|endoftext|>", "</s>"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 30))) for _ in range(120)]
    return texts + ["", None, "▁ is a space to one side", texts[0], texts[0], " ", "a" * 700, "\x00"]


def byte_ends(tokens):
    ends, at = [], 0
    for token in tokens:
        at += len(token)
        ends.append(at)
    return ends


def brute_force(texts, folder):
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = SentencePieceProcessor(model_file=os.path.join(folder, sentence_pieces.MODEL_FILE))
    surface = sentence_pieces.token_bytes(two)
    letters = [c for c in range(256) if 33 <= c < 127 or 161 <= c < 173 or c > 173]
    letter = {chr(c): c for c in letters} | {chr(256 + k): c for k, c in enumerate(c for c in range(256) if c not in letters)}
    found = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        bytes_a = [bytes(letter[c] for c in one.id_to_token(k)) for k in a]
        bytes_b = [surface[k] for k in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        ends_a, ends_b = byte_ends(bytes_a), byte_ends(bytes_b)
        links = [
            (x, y) for x, e, s in zip(a, ends_a, [0] + ends_a) for y, f, t in zip(b, ends_b, [0] + ends_b) if s < f and t < e
        ]
        groups, since = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            part = lambda ids, ends: ",".join(str(k) for k, e in zip(ids, ends) if since < e <= end)
            groups.append(part(a, ends_a) + "|" + part(b, ends_b))
            since = end
        found.append((a, b, links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in found for pair in set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return sorted(
        (
            k, len(a), len(b), groups.count("|"), len(links), sum(counts[p] == best[p[0]] for p in links),
            sum(counts[p] for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for k, (a, b, links, groups) in enumerate(found)
    )


@pytest.mark.parametrize("most", [0, 40, 1 << 20])
def test_alignment_matches_plain_python(spark, tmp_path, monkeypatch, most):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(token_alignment.with_link_counts, "__defaults__", (most,))
    got = token_alignment.document_alignment(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == brute_force(texts, os.environ["TOKENIZER_DIR"])


def test_other_columns_stay(spark):
    """Invented vocabularies: ids 0 to 3 are a, b, ab and nothing."""
    tokens = [b"a", b"b", b"ab", b""]
    rows = [(1, "x", [2, 0], [0, 1, 0]), (1, "x", [2], [1]), (None, None, None, []), (2, "y", [0, 1], [2])]
    table = spark.createDataFrame(rows, "row int, of_row string, one array<int>, two array<int>")
    aligned = token_alignment.align(table, "one", "two", tokens, tokens)
    assert aligned.columns == ["row", "of_row", *token_alignment.ADDED]
    assert sorted(r.groups for r in aligned.collect()) == ["", "", "0,1|2", "2|0,1;0|0"]
    counted = token_alignment.with_link_counts(aligned.cache(), 0)
    assert sorted(map(tuple, counted.drop("groups").collect()), key=repr) == sorted(
        [(1, "x", 2, 3, 2, 3, 3, 3), (1, "x", 0, 0, 0, 0, 0, 0), (None, None, 0, 0, 0, 0, 0, 0), (2, "y", 2, 1, 1, 2, 2, 2)], key=repr
    )


def test_no_documents(spark):
    empty = spark.createDataFrame([], "one array<int>, two array<int>")
    assert token_alignment.with_link_counts(token_alignment.align(empty, "one", "two", [b"a"], [b"a"]).cache()).collect() == []
