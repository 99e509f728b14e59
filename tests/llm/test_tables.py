"""Sharding, mixing, URL rules and fingerprints against plain versions on invented rows."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import fingerprints, mixing, sharding, urls


def test_shards_are_near_their_weights_and_stable(spark):
    keys = spark.range(8000).select(F.col("id").alias("k"))
    three = sharding.shard(keys, "k", [1.0, 1.0, 2.0])
    four = sharding.shard(three, "k", [1.0, 1.0, 2.0, 1.0], out="next")
    counts = {r.shard: r["count"] for r in three.groupBy("shard").count().collect()}
    assert abs(counts[2] - 4000) < 250 and abs(counts[0] - 2000) < 200
    moved = four.where("shard != next")
    assert moved.where("next != 3").isEmpty() and abs(moved.count() - 1600) < 200


def test_slots_have_no_gaps(spark, sf0001):
    rows = sharding.shard_documents(spark, sf0001).collect()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_raking_meets_every_margin():
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 1000, 24).astype(float)
    members = [np.repeat(np.arange(6), 4), np.tile(np.arange(4), 6)]
    targets = [np.full(6, 1 / 6), np.array([0.4, 0.3, 0.2, 0.1])]
    fitted = mixing.rake(tokens, members, targets)
    for where, target in zip(members, targets):
        assert np.allclose(np.bincount(where, fitted), target, atol=1e-5)
    with pytest.raises(ValueError):
        mixing.rake(np.array([1.0, 1.0]), [np.array([0, 1]), np.array([0, 1])], [np.array([0.5, 0.5]), np.array([0.9, 0.1])])


def test_sample_meets_target_shares(spark):
    rows = [(i, "a b c d", "big" if i % 4 else "small", "en") for i in range(20000)] + [(None, None, None, None), (1, "", "big", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("topic", F.lit("mine"))
    got = mixing.mix(docs, {"source": {"big": 0.5, "small": 0.5}})
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts["small"] == 5000 and abs(counts["big"] - 5000) < 300
    assert got.columns == docs.columns and got.select("topic").distinct().count() == 1
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("driver_cells", [50_000, 0])
def test_rare_values_have_their_own_targets(spark, monkeypatch, driver_cells):
    monkeypatch.setattr(mixing, "DRIVER_CELLS", driver_cells)
    # 60 sources, the even ones three times as large; one document in a hundred is in a rare language
    rows = [(i, "a b c d", f"s{i % 120 // 2 * 2 if i % 4 else i % 120 // 2 * 2 + 1}", "xx" if i % 101 == 0 else "en") for i in range(24000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    before = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    got = mixing.mix(docs, {"source": 0.0, "lang": {"en": 0.98, "xx": 0.02}}).cache()
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    mean = sum(counts.values()) / len(counts)
    assert len(before) >= 60 and max(before.values()) > 1.9 * min(before.values()) and counts.keys() == before.keys()
    assert all(abs(n - mean) < 5 * mean ** 0.5 for n in counts.values())
    assert abs(got.where("lang = 'xx'").count() / got.count() - 0.02) < 0.006


def test_exponents_that_contradict_each_other_give_way():
    # each language has one source only
    tokens, own = np.array([900.0, 100.0]), np.array([0, 1])
    fitted = mixing.rake(tokens, [own, own], [np.array([0.5, 0.5]), np.array([0.8, 0.2])], giving=[True, True])
    assert 0.2 < fitted[1] / fitted.sum() < 0.5
    fitted = mixing.rake(tokens, [own, own], [np.array([0.5, 0.5]), np.array([0.8, 0.2])], giving=[False, True])
    assert np.allclose(fitted, 0.5, atol=1e-4)


def judged(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rng = np.random.default_rng(4)
    labels, steps = ["com", "org", "a", "b", "ab", "É"], ["", "/", "/a", "/a/b", "/ab?q", "/a#x", "?/a"]
    rules = sorted({(".".join(rng.choice(labels[:5], rng.integers(1, 4))), str(rng.choice(["", "/", "/a", "/a/"])), "") for _ in range(40)})
    rules = [(h, p, "block" if i % 2 else "allow") for i, (h, p, _) in enumerate(rules)]
    pages = [("x://" + ".".join(rng.choice(labels, rng.integers(1, 5))).upper() + rng.choice(steps)) for _ in range(400)]
    pages += [None, "", "no scheme", "http://", "a://b.com://c", pages[0], "h://a.b..com/\n/a"]
    df = spark.createDataFrame([*enumerate(pages), (0, pages[0])], "page_id long, url string")
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in urls.judge(df, spark.createDataFrame(rules, "host string, path string, verdict string")).collect() if r.rule)
    want = sorted((i, *judged(u, rules)) for i, u in [*enumerate(pages), (0, pages[0])] if judged(u, rules)[2])
    assert got == want
    assert urls.judge(df, spark.createDataFrame(rules, "host string, path string, verdict string")).count() == len(pages) + 1


def test_next_rows_and_edited_texts(spark, sf0001):
    rows = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())
    got = {r.doc_id: r for r in fingerprints.fingerprint_documents(spark, sf0001).collect()}
    assert len(got) == len(rows)
    prints = {}
    for i, (key, text) in enumerate(rows):
        half = len(text) // 2
        edited = text[:len(text) - half] + rows[(i + 1) % len(rows)][1][:half]
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[key].near_edited <= 1 and 0 <= got[key].near_next <= 1
        assert prints.setdefault(text, got[key].fingerprint) == got[key].fingerprint


def test_near_copies_in_a_large_group_stay_alike(spark):
    rng = np.random.default_rng(3)
    # invented words; a third of the texts are one text with four of its 200 words changed
    words = np.array([f"w{i}" for i in range(3000)])
    template = rng.choice(words, 200, replace=False)
    rows = [" ".join(rng.choice(words, 200)) for _ in range(400)]
    for _ in range(200):
        copy = template.copy()
        copy[rng.choice(200, 4, replace=False)] = rng.choice(words, 4)
        rows.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(rows)], "id long, text string")
    prints = docs.withColumn("hashes", fingerprints.fingerprint(F.col("text"), fingerprints.lexicon(docs)))
    whole = prints.where("id = 400").select(F.col("hashes").alias("first"))
    alike = prints.crossJoin(whole).select("id", fingerprints.likeness(F.col("hashes"), F.col("first")).alias("near"))
    assert alike.where("id >= 400").agg(F.min("near")).first()[0] > 0.6
    assert alike.where("id < 400").agg(F.max("near")).first()[0] < 0.2


def test_next_of_odd_keys(spark):
    df = spark.createDataFrame([(None, "n"), (5, "b"), (5, "a"), (-2, None), (9, "z")], "k long, text string")
    got = sorted(((r.k, r.text, r.next.text) for r in fingerprints.with_next(df, "k", ["text"]).collect()), key=str)
    assert got == sorted([(None, "n", None), (-2, None, "a"), (5, "a", "b"), (5, "b", "z"), (9, "z", "n")], key=str)
    assert fingerprints.with_next(df.limit(0), "k", ["text"]).count() == 0
