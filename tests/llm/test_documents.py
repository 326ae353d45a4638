"""Operators on whole documents, compared with plain Python over the same rows."""

import hashlib
import os
import random
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyshelf.llm import byte_pairs, near_duplicates, repeats, sharding, spot_signatures
from skyshelf.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _text string, ids int, node int"


def made_up_texts():
    """Invented words, with exact and near copies, shared passages, runs of one word and odd white space."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["The", "the", "and", "Ünï", "a b", "x"]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    base, passage = prose(200), prose(35)
    texts = [base, base, base[:90] + ["new"] + base[90:], base[:60] + prose(30) + base[60:], ["x"] * 70, ["x"] * 25]
    texts += [prose(40) + passage + prose(30), passage + prose(10), prose(25) + passage[:20], prose(20) + passage[:19]]
    texts += [prose(60) * 2, prose(4), prose(4), ["one"], ["one"], prose(20), prose(1500)]
    texts += [base[:k] + ["edit%d" % k] + base[k + 1 :] for k in range(0, 200, 11)]
    joined = [rng.choice([" ", "\n", "  ", "\t"]).join(t) for t in texts]
    return joined + ["", "   \n\t ", "ONE", "\x0b one\x0c", "###", "a" * 3000, None, None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 3, t, "en", "s", None, "clash", 1, 2) for k, t in enumerate(made_up_texts())]
    return rows


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.createDataFrame(docs, SCHEMA).repartition(5).cache()


def words_of(text):
    return (text or "").encode().split()


def brute_repeats(rows, size=20):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words, gone = words_of(text), set()
        for k in range(len(words) - size + 1):
            window = tuple(words[k : k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out[doc_id] = (len(words), len(gone), kept)
    return out


def brute_groups(rows, percent=85):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[doc_id] = set(runs)
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k)) for k in ids}


def test_repeats_match_plain_python(table, docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(table).collect()}
    assert got == brute_repeats([(r[0], r[1] or "") for r in docs])


def test_repeats_over_a_stored_table(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.without_repeats(stored).collect()}
    assert got == brute_repeats([(r.doc_id, r.text or "") for r in stored.select("doc_id", "text").collect()])


def test_groups_match_all_pairs(table, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == brute_groups([r[:2] for r in docs])


def test_groups_over_a_stored_table(spark, data_root):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(stored).collect()}
    assert got == brute_groups([(r.doc_id, r.text) for r in stored.select("doc_id", "text").collect()])


def test_copies_alike_only_through_their_original_are_one_group(spark):
    """Invented texts: each copy is near its original, but no two copies are near each other."""
    rng = random.Random(8)
    rows = []
    for family in range(4):
        original = [f"w{rng.randrange(5000)}" for _ in range(200)]
        rows.append((1000 * family + 500, " ".join(original)))
        for copy in range(150):
            words = list(original)
            for at in rng.sample(range(5, 195, 10), 3):
                words[at] = f"edit{copy}"
            rows.append((1000 * family + copy, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == brute_groups(rows)


@pytest.mark.parametrize("centres", [True, False])
def test_near_copies_among_texts_of_the_same_sentences(spark, monkeypatch, centres):
    """Invented texts of five out of twelve sentences: all share buckets, only a text and its own copy are near.

    Without links to the buckets' centres, comparing the sets has to find the copies alone.
    """
    if not centres:
        none = lambda shared: shared.select(F.col("node").alias("a"), F.col("node").alias("b")).where("a <> b")
        monkeypatch.setattr(near_duplicates, "candidate_links", none)
    sentences = [[f"s{k}w{n}" for n in range(13)] for k in range(12)]
    rows, want = [], {}
    for k, chosen in enumerate(combinations(sentences, 5)):
        words = [w for sentence in chosen for w in sentence]
        rows.append((10 * k, " ".join(words)))
        want[10 * k] = 10 * k
        if k % 2 == 0:
            rows.append((10 * k + 5, " ".join(words[:-4] + ["at", "the", "other", "end"])))
            want[10 * k + 5] = 10 * k
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()} == want


def test_near_pairs_among_many_texts_on_one_template(spark):
    """Invented texts: a template with a part of their own; two by two these parts are alike in some words."""
    template, rows, want = [f"t{n}" for n in range(450)], [], {}
    for k in range(400):
        own = [f"pair{k}w{n}" for n in range(15)]
        for copy in range(2):
            rows.append((2 * k + copy, " ".join(template + own + [f"text{k}c{copy}w{n}" for n in range(36)])))
            want[2 * k + copy] = 2 * k
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()} == want


@pytest.mark.parametrize("common", [0, 5])
def test_compared_sets_give_the_groups_of_all_pairs(spark, monkeypatch, common):
    """Invented texts of a few sentences with edits, grouped without links to the buckets' centres."""
    monkeypatch.setattr(near_duplicates, "candidate_links", lambda shared: shared.selectExpr("node a", "node b").where("a <> b"))
    monkeypatch.setattr(near_duplicates, "COMMON", common)
    monkeypatch.setattr(near_duplicates, "BLOCK", 40)
    monkeypatch.setattr(near_duplicates, "COLUMNS", 64)
    rng, rows = random.Random(common), []
    for k in range(240):
        words = [f"s{s}w{n}" for s in sorted(rng.sample(range(7), 5)) for n in range(20)]
        for edit in range(rng.randrange(4)):
            words[rng.choice([0, 1, 50, 98, 99])] = f"edit{rng.randrange(9)}"
        rows.append((k, " ".join(words[: rng.randrange(85, 101)])))
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == brute_groups(rows)


def test_corpus_keeps_one_of_two_texts_alike_by_four_fifths(spark):
    """Invented texts: 90 of 110 runs of five words are in both."""
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:94] + [f"other{n}" for n in range(10)]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, table, "").collect()] == [1]


def test_components_of_chains_stars_and_rings(spark):
    chain = [(k, k + 1) for k in range(0, 60)]
    star = [(100, k) for k in range(101, 140)]
    ring = [(200 + k, 200 + (k + 1) % 9) for k in range(9)]
    links = spark.createDataFrame(chain + star + ring + [(300, 300)], "a long, b long")
    got = dict(connected_components(links).collect())
    want = {k: 0 for k in range(61)} | {k: 100 for k in range(100, 140)} | {k: 200 for k in range(200, 209)}
    assert got == want


def test_permutation_is_one_to_one_and_can_be_inverted():
    for n in (1, 2, 3, 17, 64, 1000):
        placed = sharding.permute(np.arange(n), n, seed=3)
        assert sorted(placed) == list(range(n))
        assert list(sharding.permute(placed, n, seed=3, inverse=True)) == list(range(n))
    assert list(sharding.permute(np.arange(1000), 1000, 1)) != list(sharding.permute(np.arange(1000), 1000, 2))


def test_shards_hold_equal_counts_without_gaps(spark, docs, tmp_path):
    rows = docs + docs[:3] + [(None, "no id", None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = sharding.document_shards(spark, str(tmp_path), shards=7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts[r.doc_id])) for r in got)


def test_fingerprints_compare_with_the_next_document(spark, docs, tmp_path):
    spark.createDataFrame(docs, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in spot_signatures.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(((r[0], r[1] or "") for r in docs), reverse=True)
    assert len(got) == len(order)
    for k, (doc_id, text) in enumerate(order):
        after = order[(k + 1) % len(order)][1]
        cut = len(text) // 3
        edited, row = text[: len(text) - cut] + after[:cut], got[doc_id]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b, c = (spot_signatures.signatures(t) for t in (text, edited, after))
        assert row.fingerprint == spot_signatures.fingerprint(a)
        assert (row.near_edited, row.near_next) == (spot_signatures.likeness(a, b), spot_signatures.likeness(a, c))


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE)


@pytest.fixture(scope="module")
def library(rank_file):
    import tiktoken

    ranks = byte_pairs.read_ranks(open(rank_file, "rb").read())
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_joined_halves_equal_the_library(library, rank_file):
    encoder = byte_pairs.PieceEncoder(byte_pairs.read_ranks(open(rank_file, "rb").read()))
    rng = random.Random(1)
    pieces = ["a" * n for n in (63, 64, 65, 129, 1000)] + [" " * 700, "ab" * 333, "the" * 200, "é" * 99, "-" * 500]
    pieces += ["".join(rng.choice(a) for _ in range(rng.randrange(60, 400))) for a in ("ab", "aeiourst", "01", "日本語a") for _ in range(60)]
    for piece in pieces:
        assert encoder.encode(piece.encode()) == library._encode_single_piece(piece), piece


def test_tokens_equal_the_library_and_decode_to_the_text(table, docs, library, rank_file):
    rows = byte_pairs.decode(byte_pairs.encode(table, rank_file), rank_file).collect()
    texts = {r[0]: r[1] or "" for r in docs}
    assert len(rows) == len(texts)
    for r in rows:
        assert list(r.ids) == library.encode_ordinary(texts[r.doc_id]) and r.decoded.decode() == texts[r.doc_id]
        assert r._text == "clash"


def test_empty_tables(spark, rank_file, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert repeats.without_repeats(empty).collect() == []
    assert near_duplicates.near_duplicate_groups(empty).collect() == []
    assert byte_pairs.decode(byte_pairs.encode(empty, rank_file), rank_file).collect() == []
    assert sharding.document_shards(spark, str(tmp_path)).collect() == []
    assert spot_signatures.document_fingerprints(spark, str(tmp_path)).collect() == []
