import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
import pyarrow as pa

from paylens.llm import quality, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# invented rows: odd spacing, repeats and a NULL
ROWS = [None, "", " \n\t", "one", "a b c a b c a b c", "same line\nother\nsame line\n\n\nsame line \nsame line",
        "é# ü|<> *$%&\x0bx\x0cy", "ab cd\r\nab cd\r\n", "a b c\nb c a\n" * 40, "x" * 70000 + " y"]


def brute(text):
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    rows = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(rows),
            len(rows) - len(set(rows)), len(covered))


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ROWS)], "doc_id long, text string, n_words int")
    got = {r[0]: tuple(r)[1:] for r in quality.measure(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(ROWS)}


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet="abé #\n\t ", max_size=60), min_size=1, max_size=6))
def test_measures_hold_for_any_split_into_chunks(rows):
    got = []
    for _, _, data, bounds in texts.chunks(pa.array(rows), limit=50):
        got += list(zip(*[x.tolist() for x in quality._measured(data, bounds)]))
    assert got == [brute(t) for t in rows]


def test_policies_and_ablations_use_the_stored_bits(spark):
    rows = [(1, 10, 0), (2, 100, 90), (3, 100, 0), (4, 10, 9), (5, None, None)]
    rules = (quality.Rule(0, "short", "n_words < 50"), quality.Rule(5, "symbols", "n_symbols > n_words / 2"))
    judged = quality.ledger(spark.createDataFrame(rows, "doc_id long, n_words long, n_symbols long"), rules)
    assert {r.doc_id: r.failed_bits for r in judged.collect()} == {1: 1, 2: 32, 3: 0, 4: 33, 5: 0}
    both, one = quality.Policy("b", ("short", "symbols")), quality.Policy("a", ("short",))
    assert {r.doc_id for r in judged.where(quality.fails(one, rules)).collect()} == {1, 4}
    assert {r.doc_id for r in judged.where(quality.fails(both, rules)).collect()} == {1, 2, 4}
    got = {r.rule: (r.failed, r.only) for r in quality.ablations(judged, both, rules).collect()}
    assert got == {"short": (2, 1), "symbols": (2, 1)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.ledger(quality.measure(docs)).count() == 0
