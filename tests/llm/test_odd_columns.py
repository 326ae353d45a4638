"""Documents without ids, and with columns named like those that stages use; all texts are invented."""

import random

import pytest

import corpus_pipeline
from skyshelf.llm import spot_signatures


def test_documents_without_ids_all_have_a_fingerprint(spark, tmp_path):
    docs = spark.createDataFrame([(None, "the one text"), (None, "the other text"), (None, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert spot_signatures.document_fingerprints(spark, str(tmp_path)).count() == 3


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_other_columns(spark, name, stage):
    rng = random.Random(1)
    text = lambda: " ".join(rng.choice(["the", "a", "of", "house", "tree", "river", "walks", "sees", "slowly"]) + "e" * rng.randrange(3) for _ in range(80)) + "."
    rows = [(k, text(), "en", "web", 400, f"kept{k}", k, f"t{k}", -k) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, tokens int, _text string, _words int")
    left = stage(spark, docs, "")
    own = [c for c in docs.columns if c in left.columns]
    assert set(own) >= {"kept", "tokens", "_text", "_words"}
    found = left.select("doc_id", "kept", "tokens", "_text", "_words").collect()
    assert found and all(tuple(r) == (r.doc_id, f"kept{r.doc_id}", r.doc_id, f"t{r.doc_id}", -r.doc_id) for r in found)
