import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paylens.llm import bpe


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_file(bpe.vocabulary_path())
    t.no_truncation()
    t.no_padding()
    return t


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(bpe.vocabulary_path())


# invented texts with odd characters, special tokens and white space
ODD = [None, "", " \n ", "Hello, world! It's 2024's", "ΣΑΣ Σ", "İstanbul éé ", "a<|endoftext|>B <|startoftext|><|x", "\x1ca\x1fb\x85c d",
       "x" * 3000, "日本語 текст 👩‍👩‍👧 ​", "'sat 'S they'LL", "aaaaaaa thththth erer", "\x00\x01", "#$%&" * 50]


def same(vocabulary, library, rows):
    for text, ids in zip(rows, vocabulary.encode(rows)):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert vocabulary.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_odd_texts_equal_the_library(vocabulary, library):
    same(vocabulary, library, ODD)


def test_every_character_equals_the_library(vocabulary, library):
    """Also those that are newer than Python's tables."""
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    rows = [" ".join(f"a{c}b 1{c}2 .{c}. {c}\u0301" for c in points[i:i + 100]) for i in range(0, len(points), 100)]
    wants = library.encode_batch(rows, add_special_tokens=False)
    for text, want, ids in zip(rows, wants, vocabulary.encode(rows)):
        assert np.frombuffer(ids, "<u4").tolist() == want.ids, text


CHARACTERS = st.characters(exclude_categories=["Cs"])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=CHARACTERS, max_size=40), st.text(alphabet="aehinorst' ", max_size=80)), max_size=5))
def test_random_texts_equal_the_library(vocabulary, library, rows):
    same(vocabulary, library, rows)


def test_table_text_round_trip(spark, sf0001, vocabulary, library):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    got = {r.doc_id: r for r in bpe.encoded_digests(docs, bpe.vocabulary_path()).collect()}
    rows = docs.collect()
    assert len(got) == len(rows)
    for r in rows:
        ids = library.encode(r.text, add_special_tokens=False).ids
        mine = got[r.doc_id]
        assert mine.n_tokens == len(ids)
        assert mine.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert mine.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_columns_pass_through(spark, vocabulary):
    df = spark.createDataFrame([(None, "a b", "old", 1.5, "g"), (2, None, None, None, None)], "doc_id long, text string, ids string, _x double, _given string")
    got = bpe.encode(df, vocabulary).orderBy("_x").collect()
    assert [(r.doc_id, r.text, len(r.ids), r._x) for r in got] == [(2, None, 0, None), (None, "a b", 8, 1.5)]
    assert bpe.encode(df.limit(0), vocabulary).count() == 0
    both = bpe.round_trip(df.withColumnRenamed("_x", "rest"), vocabulary)
    assert both.columns == ["doc_id", "text", "rest", "_given", "ids", "decoded"] and both.where("doc_id is null").first().decoded == "a</w> b</w>"
