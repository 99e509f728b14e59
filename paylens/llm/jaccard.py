"""Near-duplicate documents by an exact Jaccard join of word n-grams.

Two texts link if their sets of n-grams are alike enough.  Sorted from rare to
frequent, such sets must share an n-gram within a short prefix.  Where a
document's prefix holds frequent n-grams, and so would meet many candidates, it
is lengthened by one or two entries, and as many more must be shared before a
pair is verified (adaptive multi-match prefixes).  Frequencies come from a sketch of fixed
size; they decide the cost, never the result.

Documents with equal sets are one node.  The pairs of a group of near copies are
never written out.  Each node first joins the group of one other node whose
prefix it meets; a group's members are compared together in one task, as one
product of small matrices, and only the links that connect it leave the task.
What remains are pairs of nodes in different groups and different components;
those are listed and verified one by one.  So no link between two components is
missed.

Most documents that meet only share a passage.  Bitmaps of the parity of their
entries tell them apart before any set is moved: two bitmaps never differ in
more bits than the sets differ in entries (bitmap filter), so no similar pair is
turned away.

Texts with fewer words than an n-gram have their whole word sequence as the one
entry.  Texts without words and rows with a NULL key link with nothing.
Repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm import components, texts
from paylens.session import materialize, ship_package

SLOTS = 1 << 20
SLICES = 64
KEY_SLOTS = 1 << 22
LONGEST_MATCH = 3
GROUP = 3000  # sets compared together in a task
BITS = 1024  # parity bits of a set
BRIEF = 4  # the same bits folded into so many 64-bit numbers
_COLUMNS = 2048
_BRIEFS = [f"brief{i}" for i in range(BRIEF)]


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text."""
    words = texts.words(data, bounds)
    hashes, out = words.hashes(), []
    grams = texts.chain(hashes, size)
    for a, b in zip(words.at[:-1].tolist(), words.at[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        else:
            out.append(texts.chain(hashes[a:b], b - a) + np.uint64(b - a) if b > a else hashes[:0])
    return out


def _sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, bounds in texts.chunks(column):
        yield from shingles(data, bounds, size)


def frequencies(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How many sets hold an n-gram of each of ``SLOTS`` hash slots."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for found in _sets(batch.column(0), size):
                np.add.at(total, (found >> np.uint64(44)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(SLICES)), pa.array([part.astype("<u4").tobytes() for part in np.split(total, SLICES)], pa.binary())],
                                         names=["slice", "n"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x, "<u4").astype("<u8") for x in table["n"].to_pylist()], 0, dtype="<u8")
        return pa.table({"slice": table["slice"][:1], "n": pa.array([total.tobytes()], pa.binary())})

    parts = docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "slice long, n binary").groupBy("slice").applyInArrow(add, "slice long, n binary")
    out = np.zeros(SLOTS, np.int64)
    for row in parts.collect():  # SLICES rows
        out.reshape(SLICES, -1)[row["slice"]] = np.frombuffer(row["n"], "<u8")
    return out


def node_of(found: np.ndarray) -> int:
    """Hash of a set, whatever the order of its entries."""
    return int(texts.mix(texts.mix(found).sum(keepdims=True)).view(np.int64)[0])


def prefix(found: np.ndarray, seen: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The set's entries to index, and how many of them a partner must share."""
    n = len(found)
    often = seen[(found >> np.uint64(44)).astype(np.int64)]
    order = np.lexsort((found, often))
    least = n - -(-n * percent // 100) + 1
    # expected candidates fall with each further entry that must be shared
    cost = np.cumsum(often[order] - 1)
    match = min(range(1, min(LONGEST_MATCH, n - least + 1) + 1), key=lambda m: cost[least + m - 2] / m ** 2 + m)
    return found[order[:least + match - 1]], match


def parities(found: np.ndarray) -> np.ndarray:
    """For each of ``BITS`` slots, whether an odd number of entries falls into it."""
    return (np.bincount((found & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1).astype(np.uint8)


def _mark(docs: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Key, node (hash of the set), size of the set, prefix, needed matches and parity bits of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies(docs, text, size))
    given = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    def mark(batch: pa.RecordBatch) -> pa.RecordBatch:
        node, n, need, kept, bits, brief = [], [], [], [], [], []
        for found in _sets(batch.column(1), size):
            node.append(node_of(found) if len(found) else None)
            n.append(len(found))
            entries, match = prefix(found, shared.value, percent) if len(found) else (found, 0)
            need.append(match)
            kept.append(entries.view(np.int64))
            odd = parities(found)
            bits.append(np.packbits(odd).tobytes())
            brief.append(np.packbits(np.bitwise_xor.reduce(odd.reshape(-1, 64 * BRIEF))).view(np.int64))
        lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)], dtype=np.int32), np.concatenate(kept) if kept else np.empty(0, np.int64))
        folded = np.array(brief, np.int64).reshape(-1, BRIEF)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(node, pa.int64()), pa.array(n, pa.int64()), pa.array(need, pa.int32()), lists,
                                           pa.array(bits, pa.binary()), *[pa.array(folded[:, i]) for i in range(BRIEF)]],
                                          names=["key", "node", "n", "need", "entries", "bits", *_BRIEFS])

    kind = docs.schema[key].dataType.simpleString()
    return texts.map_texts(given, f"key {kind}, node long, n long, need int, entries array<bigint>, bits binary, {', '.join(f'{b} long' for b in _BRIEFS)}", mark)


def _labels(alike: np.ndarray) -> np.ndarray:
    """Component (position of its first member) of each row of a square matrix of links."""
    label = np.full(len(alike), -1)
    for first in range(len(alike)):
        if label[first] < 0:
            label[first] = first
            front = np.array([first])
            while len(front):
                front = np.flatnonzero(alike[front].any(0) & (label < 0))
                label[front] = first
    return label


def screened(bits: list[bytes], size: np.ndarray, percent: int) -> np.ndarray:
    """Components of some sets, linked where their parity bits and sizes let them be alike enough."""
    odd = np.unpackbits(np.frombuffer(b"".join(bits), np.uint8)).reshape(len(bits), BITS).astype(np.float32)
    ones = odd.sum(1)
    differ = ones[:, None] + ones[None, :] - 2 * (odd @ odd.T)
    return _labels((differ * (100 + percent) <= (100 - percent) * (size[:, None] + size[None, :]))
                   & (100 * np.minimum.outer(size, size) >= percent * np.maximum.outer(size, size)))


def connecting(rows: list[np.ndarray], percent: int) -> np.ndarray:
    """Component (position of its first member) of each of some sorted sets, linked where they are alike enough."""
    m = len(rows)
    size = np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(m), size)
    entries, place, often = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    column = np.cumsum(often > 1) - 1  # an entry of one set only adds to no intersection
    used = often[place] > 1
    owner, place = owner[used], column[place[used]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((m, m), np.float32)
    for start in range(0, int((often > 1).sum()), _COLUMNS):
        a, b = np.searchsorted(place, (start, start + _COLUMNS))
        block = np.zeros((m, _COLUMNS), np.float32)
        block[owner[a:b], place[a:b] - start] = 1
        both += block @ block.T
    alike = 100 * both >= percent * (size[:, None] + size[None, :] - both)
    return _labels(alike)


def _candidate_groups(homes: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """``node``, ``home`` and ``label`` of the members of each group that may have a partner in it."""
    def screen(table: pa.Table) -> pa.Table:
        label = screened(table["bits"].to_pylist(), table["n"].to_numpy(), percent)
        found, often = np.unique(label, return_counts=True)
        return table.select(["node", "home"]).append_column("label", pa.array(label)).filter(pa.array(np.isin(label, found[often > 1])))

    return homes.join(facts.select("node", "n", "bits"), "node").groupBy("home").applyInArrow(screen, "node long, home long, label long")


def _grouped_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect the members of each group (``home``, ``label``) as their similarities do."""
    def compare(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        label = connecting([np.frombuffer(table["entries"][int(i)].as_py(), "<u8") for i in first], percent)
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": nodes[label[joined]], "b": nodes[joined]})

    return groups.join(sets, "node").groupBy("home", "label").applyInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are alike enough. ``a`` may occur in many pairs; its set is sent once for each ``GROUP``."""
    dealt = pairs.join(pairs.groupBy("a").agg(F.count(F.lit(1)).alias("of")), "a") \
        .select("a", "b", F.pmod(F.xxhash64("b"), F.ceil(F.col("of") / GROUP)).alias("part"))
    left = dealt.select("a", "part").distinct().join(sets.withColumnRenamed("node", "a"), "a")
    right = dealt.join(sets.withColumnRenamed("node", "b"), "b").select(
        F.col("a").alias("hub"), F.col("part").alias("share"), F.col("b").alias("other"), F.col("entries").alias("theirs"))

    def compare(one: pa.Table, many: pa.Table) -> pa.Table:
        keep = np.zeros(many.num_rows, bool)
        if one.num_rows:
            mine = np.frombuffer(one["entries"][0].as_py(), "<u8")
            for i, packed in enumerate(many["theirs"]):
                other = np.frombuffer(packed.as_buffer(), "<u8")
                both = int((mine[np.minimum(np.searchsorted(mine, other), len(mine) - 1)] == other).sum())
                keep[i] = 100 * both >= percent * (len(mine) + len(other) - both)
        return many.select(["hub", "other"]).rename_columns(["a", "b"]).filter(pa.array(keep))

    return left.groupBy("a", "part").cogroup(right.groupBy("hub", "share")).applyInArrow(compare, "a long, b long")


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS))


def _sets_of(docs: DataFrame, key: str, text: str, size: int, keys: DataFrame) -> DataFrame:
    """``node`` and packed set of the documents with these keys, and of a few others.

    The keys travel as a bitmap of fixed size, so texts are not shuffled.  Keys
    that share a bit with a wanted one add sets that nothing asks for.
    """
    bits = keys.select(_slot(F.col("key")).alias("slot")).groupBy(F.floor(F.col("slot") / 32).alias("i")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 as int))")).alias("bits")).toPandas()  # at most KEY_SLOTS / 32 rows
    table = np.zeros(KEY_SLOTS // 32, np.uint32)
    table[bits["i"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    wanted = docs.sparkSession.sparkContext.broadcast(table)

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        slot = batch.column(0).to_numpy()
        hit = wanted.value[slot // 32] >> (slot % 32).astype(np.uint32) & 1 == 1
        found = [f for f in _sets(batch.column(1).filter(pa.array(hit)), size) if len(f)]
        return pa.RecordBatch.from_arrays([pa.array([node_of(f) for f in found], pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
                                          names=["node", "entries"])

    given = docs.where(F.col(f"`{key}`").isNotNull()).select(_slot(F.col(f"`{key}`")).alias("slot"), F.col(f"`{text}`").cast("string").alias("text"))
    return texts.map_texts(given, "node long, entries binary", pack)


def link(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Two rows link if their sets of ``size``-word n-grams have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the
    smallest key that links lead to.
    """
    marked = materialize(_mark(docs, key, text, size, percent), "ngram-prefixes")
    present = marked.where("key is not null and n > 0")
    # entries that two different nodes hold; all other entries are dropped where they are sorted together
    every = Window.partitionBy("entry")
    meeting = materialize(present.select("node", F.explode("entries").alias("entry"))
                          .withColumns({"hub": F.min("node").over(every), "high": F.max("node").over(every)})
                          .where("hub != high").select("entry", "node", "hub").distinct(), "ngram-meetings")

    # each node joins the group of the node it meets most often among the smallest of its entries
    met = meeting.groupBy("node", "hub").agg(F.count(F.lit(1)).alias("c"))
    joined = met.groupBy("node").agg(F.max_by("hub", F.struct(F.col("hub") != F.col("node"), "c", "hub")).alias("hub"))
    sizes = joined.groupBy("hub").agg(F.count(F.lit(1)).alias("of"))
    homes = joined.join(sizes, "hub").select("node", "hub", F.pmod(F.xxhash64("node"), F.ceil(F.col("of") / GROUP)).alias("part"))
    homes = materialize(homes.select("node", "hub", F.xxhash64("hub", "part").alias("home")), "ngram-homes")
    facts = present.groupBy("node").agg(F.min("key").alias("key"), *[F.first(c).alias(c) for c in ("n", "need", "bits", *_BRIEFS)])
    facts = materialize(facts.join(homes.select("node"), "node", "left_semi"), "ngram-nodes")
    # the hub itself is compared with every part of its group
    with_hubs = homes.select("node", "home").unionAll(homes.select(F.col("hub").alias("node"), "home")).distinct()
    groups = materialize(_candidate_groups(with_hubs, facts, percent), "ngram-groups")
    sets = _sets_of(docs, key, text, size, facts.join(groups, "node", "left_semi"))
    links = materialize(_grouped_links(groups, sets, percent), "ngram-links")
    root = components.roots(links)

    placed = meeting.select("entry", "node").join(homes.select("node", "home"), "node").join(root, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = placed.groupBy("entry").agg(F.min("root").alias("r0"), F.max("root").alias("r1"), F.min("home").alias("h0"), F.max("home").alias("h1")) \
        .where("r0 != r1 and h0 != h1").select("entry")
    pairs = materialize(_pairs_apart(placed.join(apart, "entry", "left_semi").join(facts.drop("key", "bits"), "node"), percent), "ngram-pairs")
    if not pairs.isEmpty():
        asked = pairs.select(F.col("a").alias("node")).unionAll(pairs.select(F.col("b").alias("node")))
        sets = materialize(_sets_of(docs, key, text, size, facts.join(asked, "node", "left_semi")), "ngram-sets")
        more = materialize(_verified(pairs, sets, percent), "ngram-links")
        if not more.isEmpty():
            root = components.roots(links.unionAll(more))
    return _labelled(marked, root, key)


def _pairs_apart(open_: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different groups and components that share enough entries and may be alike enough."""
    carried = ("node", "root", "home", "n", "need", *_BRIEFS)
    x = open_.select("entry", *[F.col(c).alias(f"{c}_a") for c in carried])
    y = open_.select("entry", *[F.col(c).alias(f"{c}_b") for c in carried])
    differ = sum((F.bit_count(F.col(f"{b}_a").bitwiseXOR(F.col(f"{b}_b"))) for b in _BRIEFS), F.lit(0))
    alike = (F.col("root_a") < F.col("root_b")) & (F.col("home_a") != F.col("home_b")) \
        & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) \
        & (differ * (100 + percent) <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
    same = x["entry"] == y["entry"]
    return x.join(y, same & alike).groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b")) \
        .agg(F.count(F.lit(1)).alias("c"), F.first(F.least("need_a", "need_b")).alias("need")).where("c >= need").select("a", "b")


def _labelled(marked: DataFrame, root: DataFrame, key: str) -> DataFrame:
    first = marked.where("key is not null and n > 0").groupBy("node").agg(F.min("key").alias("first")).join(root, "node", "left")
    lowest = first.groupBy(F.coalesce("root", "node").alias("root")).agg(F.min("first").alias("component"))
    named = first.select("node", F.coalesce("root", "node").alias("root")).join(lowest, "root").select("node", "component")
    own = F.when(F.col("n") > 0, F.col("component"))
    return marked.select("key", "n", F.when(F.col("key").isNotNull(), F.col("node")).alias("node")).join(named, "node", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce(own, F.col("key")).alias("component_id"))


def link_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word n-grams."""
    return link(texts.documents(spark, base_dir), size=3, percent=90)
