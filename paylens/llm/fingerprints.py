"""I-Match fingerprints: hashes of a text's informative terms.

Terms in more than ``MOST`` or less than ``LEAST`` of the documents say little
about what a text is; only those between are kept (the lexicon).  A text's
distinct lexicon terms are sorted and hashed once for each of several random
subsets of the lexicon.  A changed word changes the hashes of its subset only,
so the share of equal hashes tells how alike two texts are.

A document holds few distinct terms, so at most ``1 / LEAST`` times their mean
number can be in the lexicon.  It travels as a bitmap of hashed terms of fixed
size.  Everything is an expression or a DataFrame operation.

A text of which the lexicon holds next to nothing, such as a member of a very
large group of near copies, is hashed over the same subsets of all its terms.
Between ``POOR`` and ``RICH`` (shares of its terms in the lexicon) one subset
after the other changes over, so that a small edit never changes them all.  NULL
reads as empty; a text without terms has a single hash.  Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm import texts

LEAST, MOST = 0.005, 0.2
POOR, RICH = 0.1, 0.25
SUBSETS = 64
SLOTS = 1 << 20  # bits of the lexicon's bitmap
_WORD = 62  # bits used of each number


def terms(text: Column) -> Column:
    """Sorted distinct hashes of the words of a text, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")
    return F.array_sort(F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 20).bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST, most: float = MOST) -> Column:
    """Bitmap of the terms whose share of documents lies in the band, as a constant array."""
    held = docs.select(F.explode(terms(F.col(f"`{text}`"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    n = docs.count()
    slots = held.where((F.col("n") >= max(2, least * n)) & (F.col("n") <= most * n)).select(_slot(F.col("term")).alias("slot"))
    # at most SLOTS / _WORD rows, whatever the corpus
    numbers = slots.groupBy(F.floor(F.col("slot") / _WORD).cast("int").alias("i")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, slot % {_WORD})")).alias("bits")).collect()
    bits = [0] * (SLOTS // _WORD + 1)
    for row in numbers:
        bits[row["i"]] = row["bits"]
    return F.split(F.lit(",".join(map(str, bits))), ",").cast("array<bigint>")


def fingerprint(text: Column, known: Column) -> Column:
    """One hash for each subset of terms (NULL where the text has no term of it)."""
    def in_lexicon(term: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), _slot(term) % _WORD)
        return F.get(known, F.floor(_slot(term) / _WORD).cast("int")).bitwiseAND(bit) != 0

    def short(values: Column) -> Column:
        return F.xxhash64(values).bitwiseAND(F.lit(0xFFFFFFFF))

    def hashes(both: Column) -> Column:
        def used(i: Column) -> Column:
            poor = F.size(both["kept"]) < F.size(both["every"]) * (F.lit(POOR) + i * F.lit((RICH - POOR) / SUBSETS))
            return F.when(poor, both["every"]).otherwise(both["kept"])

        parts = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
                            lambda i: F.filter(used(i), lambda t: F.pmod(t, F.lit(SUBSETS)) == i))
        return F.when(F.size(both["every"]) == 0, F.array(short(both["every"]))).otherwise(
            F.transform(parts, lambda p: F.when(F.size(p) > 0, short(p))))

    # a transform over one element computes its terms once for all uses
    one = F.transform(F.array(terms(text)), lambda every: F.struct(every.alias("every"), F.filter(every, in_lexicon).alias("kept")))
    return F.get(F.transform(one, hashes), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of the subsets found in either text whose hashes are equal (0 to 1)."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda e: e))
    found = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.isNotNull() | y.isNotNull()), lambda e: e))
    return F.coalesce(equal / found, F.lit(0.0))


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), ".", "-")


def with_next(docs: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Add struct ``next``: ``values`` of the row with the next larger integer ``key``; the first row follows the last.

    NULL keys come first; equal keys are ordered by the values.  Rows are dealt
    to ranges of keys of even size.  The first row of a range is also copied to
    the end of the range before, so each range is complete by itself.
    """
    place = F.coalesce(F.col(f"`{key}`").cast("long"), F.lit(-(1 << 63)))
    ranges = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.min(place), F.percentile_approx(place, [i / ranges for i in range(1, ranges)], 50 * ranges)).first()
    starts = sorted({cuts[0], *(cuts[1] or [])} - {None}) or [0]
    array = F.array(*[F.lit(s).cast("long") for s in starts])
    own = F.size(F.filter(array, lambda s: s <= F.col("_place"))) - 1
    rest = [c for c in docs.columns if c.lower() != "next"]
    # the given columns are renamed, so that they cannot clash with the others
    names = {c: f"given{i}" for i, c in enumerate(rest)}
    dealt = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()], place.alias("_place")).withColumn("_range", own)
    before = F.pmod(F.col("_range") - 1, F.lit(len(starts)))
    copies = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")),
                     F.when(F.get(array, F.col("_range")) == F.col("_place"), F.struct(before.alias("range"), F.lit(True).alias("copy"))))
    spread = dealt.withColumn("_at", F.explode(F.filter(copies, lambda c: c.isNotNull())))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", "_place", *[names[v] for v in values])
    return spread.withColumn("next", F.lead(F.struct(*[F.col(names[v]).alias(v) for v in values])).over(order)).where("not _at.copy") \
        .select(*[F.col(name).alias(c) for c, name in names.items()], "next")


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has its second half replaced by the start of the next
    document.  Its likeness to the original, against that of the next document,
    shows what the fingerprint still recognises.
    """
    docs = texts.documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = lexicon(docs)
    pairs = with_next(docs.withColumn("hashes", fingerprint(F.col("text"), known)), "doc_id", ["text", "hashes"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = pairs.withColumn("edited", F.concat(F.left(F.col("text"), n - half), F.left(F.col("next.text"), half)))
    marked = edited.withColumn("edited_hashes", fingerprint(F.col("edited"), known))
    return marked.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next.hashes")).alias("near_next"))
