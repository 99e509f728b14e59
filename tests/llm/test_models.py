"""Held-out accuracy and odd rows of the language and toxicity models."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paylens.llm import language

ODD = [(None, None), (1, ""), (2, " \n"), (3, "123 ###"), (4, "the and of " * 30000), (4, "the"), (4, "the")]


def test_language_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.identify_documents(spark, sf001).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_language_spans_and_odd_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit(docs)
    one = {r.lang: r.text for r in docs.where("n_chars > 3000 and n_chars < 6000").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    mixed = one["en"] + " " + one["fr"]
    df = spark.createDataFrame([*ODD, (9, mixed)], "id long, text string").withColumn("score", F.lit("old"))
    got = language.identify(df, model).collect()
    by = {r.text: r for r in got}
    assert len(got) == 8 and all(by[t].lang_pred == "und" and by[t].score == 0 and not by[t].spans for t in (None, "", " \n", "123 ###"))
    spans = by[mixed].spans
    assert {s.lang for s in spans} == {"en", "fr"}
    assert spans[0].first == 0 and all(a.last + 1 == b.first for a, b in zip(spans, spans[1:]))
    assert language.identify(df.limit(0), model).count() == 0
    assert {r.lang_pred for r in language.identify(df, language.fit(docs.limit(0))).collect()} == {"und"}


def test_texts_of_several_known_languages_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    long = docs.where("length(text) > 3000").groupBy("lang").agg(F.min("text").alias("text"))
    words = {r.lang: r.text.split() for r in long.collect()}
    # made up for the test: several languages in one text, and words of none
    several = " ".join(" ".join(words[name][:100]) for name in sorted(words)[:3])
    none = "xqzv wkjq zzxk qvwp jxkq vbqz kwxz pqjv " * 10
    extra = spark.createDataFrame([(-1, several, None), (-2, none, None), (-3, "Ωψξ ζηθ φχψ " * 20, None), (-4, "12 34", None)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionAll(extra), sf001).select("doc_id").collect()}
    assert kept & {-1, -2, -3, -4} == {-1}
    lettered = {r.doc_id for r in docs.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}
    assert lettered <= kept


def test_scripts_follow_code_points():
    names = [None, *[name for name, _ in language.SCRIPTS]]
    text = "aÉ1ж«ש ไท हि தமி 漢字 かな 한글 𠀀 😀 ก"
    data = np.frombuffer(text.encode(), np.uint8)
    got = language.scripts_of(data)
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    want = {}
    for i, (name, ranges) in enumerate(language.SCRIPTS):
        want |= {c: i + 1 for c in text if any(low <= ord(c) <= high for low, high in ranges)}
    assert [got[s] for s in starts] == [want.get(c, 0) for c in text] and not np.delete(got, starts).any()
    assert {names[s] for s in got} == {None, "Latin", "Cyrillic", "Hebrew", "Thai", "Devanagari", "Tamil", "Han", "Kana", "Hangul"}


def test_scripts_narrow_the_languages(spark):
    # made up for the test: languages that share no script, in texts too short to know their words
    rows = [("hi", "यह एक किताब है"), ("ta", "இது ஒரு புத்தகம்"), ("th", "นี่คือ หนังสือ"), ("zh", "这是 一本书"), ("ja", "これは ほんです")] * 3
    model = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    new = {"hi": "नमस्ते दुनिया", "ta": "வணக்கம் உலகம்", "th": "สวัสดี ชาวโลก", "zh": "你好 世界", "ja": "こんにちは 世界の"}
    got = language.identify(spark.createDataFrame([*new.items()], "lang string, text string"), model)
    assert {r.lang: r.lang_pred for r in got.collect()} == {name: name for name in new}


def test_switching_labels_equal_a_search_of_all():
    rng = np.random.default_rng(7)
    for n in range(1, 7):
        scores = rng.normal(0, 3, (n, 3))
        found = language._decode(scores, 2.0)
        value = {path: sum(scores[i, x] for i, x in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:])) for path in itertools.product(range(3), repeat=n)}
        assert value[tuple(found)] == pytest.approx(max(value.values()))


def test_language_counts_do_not_reach_the_driver_as_python_objects(spark, monkeypatch):
    df = spark.createDataFrame([("the cat sat", "en"), ("le chat dort", "fr")], "text string, lang string")

    def refuse(self):
        raise AssertionError("a row for each feature and language")

    for name in ("toPandas", "toLocalIterator"):
        monkeypatch.setattr(type(df), name, refuse)
    model = language.fit(df)
    assert model.names == ["en", "fr"]
