"""Stages of the corpus pipeline on invented rows."""

import hashlib

import corpus_pipeline
from paylens.llm import bpe


def test_near_duplicates_go_whatever_their_ids(spark):
    # made up for the test: ids used twice, missing ids, and exact and near copies
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, one), (2, one + " more"), (2, two), (2, three), (None, three), (None, four), (None, four + " more"), (5, "short"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    kept = [tuple(r) for r in got.collect()]
    assert got.columns == docs.columns and set(kept) <= set(rows) and len(kept) == 6
    assert {(1, one), (2, two), (2, three), (5, "short"), (None, None)} <= set(kept)


def test_encoded_texts_are_decoded_again(spark):
    rows = ["Two words", "", None, "Größe 東京\n\tx"]
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    vocabulary = bpe.read_vocabulary(bpe.vocabulary_path())
    # the vocabulary may normalise a text, so the decoded one can differ from it
    decoded = [vocabulary.decode(got[i].ids) for i in range(len(rows))]
    assert decoded[0].split() and all(got[i].decoded_sha256 == hashlib.sha256(text.encode()).hexdigest() for i, text in enumerate(decoded))
    assert all(len(r.ids) == 4 * r.n_tokens for r in got.values())
