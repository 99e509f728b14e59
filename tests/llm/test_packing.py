import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.llm import packing


@pytest.fixture(scope="module")
def encoder():
    return packing.read_encoder(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_library_for_every_character(encoder, library):
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    rows = ["".join(f"a{c}1{c}.{c} {c}  {c}a {c}{c}'s" for c in points[i:i + 50]) for i in range(0, len(points), 50)]
    for text, want in zip(rows, library.encode_batch(rows, add_special_tokens=False)):
        assert encoder.encode(text).tolist() == want.ids


def test_ids_of_odd_texts(encoder, library):
    for text in ["", "a<|endoftext|> b<|endoftext", " " * 1_200_000 + "x", "x" * 50_000, "\r\n \t　 a"]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_levels_minimise_the_sum_of_squares():
    rng, packer = np.random.default_rng(1), packing.Packer(16)
    for i in range(600):
        n, counts = int(rng.integers(1, 16)), packer.count.copy()

        def squares(level):
            after = counts.copy()
            if level:
                after[level] -= 1
            if level + n < 16:
                after[level + n] += 1
            return int((after[1:] ** 2).sum())

        options = [h for h in range(16 - n + 1) if h == 0 or counts[h]]
        assert squares(packer.level_for(n)) == min(map(squares, options))
        list(packer.add(i, np.arange(n)))
        assert packer.count.tolist() == [len(level) for level in packer.open]


@pytest.mark.parametrize("most_open", [5, 4096])
def test_every_id_lies_in_one_piece_and_nothing_is_padded(most_open):
    rng, packer = np.random.default_rng(2), packing.Packer(64, most_open)
    sizes = [*rng.integers(1, 40, 300), *[35] * 200, 64, 128, 1000, 1]
    windows = [w for i, n in enumerate(sizes) for w in packer.add(i, np.arange(n))] + list(packer.close())
    seen = defaultdict(list)
    for window in windows:
        for document, start, ids in window:
            assert len(ids) and ids.tolist() == list(range(start, start + len(ids)))
            seen[document] += ids.tolist()
    assert all(sorted(seen[i]) == list(range(n)) for i, n in enumerate(sizes))
    filled = [sum(len(ids) for _, _, ids in window) for window in windows]
    assert all(n & (n - 1) == 0 and n <= 64 for n in filled) and sum(n < 64 for n in filled) <= 6 * (1 if most_open > 600 else len(sizes))


def test_pieces_of_a_table(spark, encoder, library):
    # made up for the test: repeated rows and ids, missing ids and texts, a long text, a clashing column
    rows = [(1, "one two"), (1, "one two"), (None, "no id"), (2, None), (3, ""), (4, "long text " * 9000), *[(i, "word " * (i % 700)) for i in range(5, 900)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("mine")).repartition(3)
    got = packing.pack(docs, encoder).collect()
    want = sorted((str(k), len(ids), tuple(ids)) for k, t in rows for ids in [library.encode(t or "", add_special_tokens=False).ids + [1]])
    assert sum(len(r.ids) for r in got) == 4 * sum(n for _, n, _ in want)
    pieces = defaultdict(list)
    for r in got:
        pieces[r.doc_id, r.doc_tokens].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for key, n, ids in want:
        if key not in ("1", "None"):
            assert [i for _, part in sorted(pieces[int(key), n]) for i in part] == list(ids)
    windows = defaultdict(list)
    for r in got:
        windows[r.sequence_id].append((r.offset, len(r.ids) // 4))
    for window in windows.values():
        window.sort()
        assert [o for o, _ in window] == np.cumsum([0, *[n for _, n in window]])[:-1].tolist()
        total = sum(n for _, n in window)
        assert total <= 2048 and total & (total - 1) == 0
    assert packing.pack(docs.limit(0), encoder).count() == 0


def test_whole_table_is_packed_without_padding(spark, sf0001):
    got = packing.pack_documents(spark, sf0001).cache()
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert got.select("doc_id").distinct().count() == docs.count()
    sizes = got.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sizes.where("n != end or n > 2048 or (n & (n - 1)) != 0").isEmpty()
    assert got.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).where("n != doc_tokens").isEmpty()
    whole = got.where("length = doc_tokens").first()
    text = docs.where(F.col("doc_id") == whole.doc_id).first().text
    ids = np.append(packing.read_encoder(os.environ["TOKENIZER_DIR"]).encode(text or ""), 1).astype("<u4")
    assert zlib.crc32(ids.tobytes()) == whole.ids_crc32
