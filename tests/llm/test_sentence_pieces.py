"""SentencePiece ids from the table of last tokens, compared with the sentencepiece library."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from skyshelf.llm import sentence_pieces


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.MODEL_FILE)


def made_up_texts(pieces):
    """Invented mixtures of letters, marks, spaces, pieces and characters that no piece holds."""
    rng = random.Random(11)
    letters = "  ▁aabetnsi.,'²\n\té漢\U0001F600​\x000<>x"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(50))) for _ in range(2000)]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(2000)]
    return texts + ["", " ", "   ", "▁", "<s>", "</s> <unk> <0x41>", "a" * 5000, " " * 999 + "b", "the" * 3000]


def test_round_trip_equals_the_library(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    texts = made_up_texts([library.id_to_piece(k) for k in range(259, 6000)]) + [None]
    rows = [(k, t, "own", -1) for k, t in enumerate(texts)] + [(None, "no id", "own", -1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, Decoded string, other int").repartition(4)
    tokens = sentence_pieces.decode(sentence_pieces.encode(docs, model_file), model_file)
    assert tokens.columns == ["doc_id", "other", "ids", "decoded"]
    got = sorted(((r.doc_id is None, r.doc_id, list(r.ids), r.decoded) for r in tokens.collect()), key=repr)
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "")
        want.append((doc_id is None, doc_id, ids, library.decode(ids)))
    assert got == sorted(want, key=repr)


def test_any_ids_can_be_decoded(spark, model_file):
    table = spark.createDataFrame([([3 + 0xC3, 262],), ([],), (None,), ([1, 261, 2],)], "ids array<int>")
    got = [r.decoded for r in sentence_pieces.decode(table, model_file).collect()]
    assert got == ["�in", "", "", "t"]


def test_empty_table(spark, model_file):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sentence_pieces.decode(sentence_pieces.encode(empty, model_file), model_file).collect() == []
