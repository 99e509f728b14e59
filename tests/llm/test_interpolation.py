import math
import re
import zlib
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from paylens.llm import interpolation

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(low), None]


def test_counts_equal_a_plain_count(spark):
    # invented rows: NULL, blank, repeated and capital words
    rows = [(i, t) for i, t in enumerate(["the cat sat", "The dog sat on the mat", None, "", " \n", "É é x", "unseen words only"] * 3)] + [(None, "the cat")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x"))
    got = interpolation.score(docs, F.col("doc_id") % 7 != 6).collect()
    learned = Counter(w for i, t in rows if i is not None and i % 7 != 6 for w in tokens(t))
    n, v = sum(learned.values()), len(learned)
    want = sorted((str(i), len(tokens(t)), sum(learned[w] > 0 for w in tokens(t)), n,
                   round(sum(math.log10((learned[w] + 1) / (n + v + 1)) for w in tokens(t)), 9)) for i, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in got) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_weights_follow_the_evidence():
    """Where the context predicts the token, its estimate gets nearly all the weight."""
    groups = pd.DataFrame({"context": [3, 3, 5], "two": [0, 0, -4000], "one": [-20, -24, -8], "n": [90, 10, 50]})
    weights = interpolation.learn_weights(groups, 1e-4)
    assert weights[3, 0] > 0.95 and weights[5, 1] > 0.95
    assert abs(weights.sum(1) - 1).max() < 1e-9


def test_held_out_texts_are_likelier_than_under_single_counts(spark, sf001):
    got = interpolation.score_documents(spark, sf001).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    held = sum(zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id").collect())
    assert got[2] == held and got[0] > got[1]


def test_empty_table(spark):
    assert interpolation.score(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_weights_are_learned_from_every_text(spark, monkeypatch):
    learn, seen = interpolation.learn_weights, []
    monkeypatch.setattr(interpolation, "learn_weights", lambda groups, uniform: seen.append(groups["n"].sum()) or learn(groups, uniform))
    docs = spark.createDataFrame([(i, "a b c " * (i + 1)) for i in range(5)], "doc_id long, text string")
    assert interpolation.score(docs, F.col("doc_id") != 4).count() == 5
    # words and end marks of the four texts learned from
    assert seen == [3 * (1 + 2 + 3 + 4) + 4]
