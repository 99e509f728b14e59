import re

import numpy as np
import pytest

from paylens.llm import components, jaccard

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(rows, size, percent):
    sets = {}
    for i, t in rows:
        w = WORD.findall((t or "").lower())
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_components_equal_all_pairs(spark, size, percent):
    """Invented texts: copies with a few changed words, a shared passage, short and empty rows."""
    rng = np.random.default_rng(size)
    words = np.array([f"w{i}" for i in range(300)])
    passage = " ".join(rng.choice(words, 60))
    rows = []
    for _ in range(12):
        base = rng.choice(words, int(rng.integers(10, 120)))
        for _ in range(int(rng.integers(1, 7))):
            copy = base.copy()
            copy[rng.integers(0, len(base), int(rng.integers(0, 4)))] = "changed" + str(rng.integers(9))
            rows.append(" ".join(copy) + (" " + passage if rng.random() < 0.3 else ""))
    rows += [None, "", " \n", "one", "One", "one two", "TWO one", "x " * 50]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link(docs, size=size, percent=percent).collect()}
    assert got == brute(rows, size, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (2, "A b c d"), (5, None)], "id long, text string")
    got = sorted(map(tuple, jaccard.link(docs, "id", size=3).collect()), key=str)
    assert got == sorted([(None, 2, None), (3, 2, 2), (3, 2, 2), (2, 2, 2), (5, 0, 5)], key=str)
    assert jaccard.link(docs.limit(0), "id").count() == 0


def test_roots_of_a_long_chain(spark):
    order = np.random.default_rng(0).permutation(60).tolist()
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (200, 200)], "a long, b long")
    got = {r.node: r.root for r in components.roots(links).collect()}
    assert got == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100, 200: 200}
