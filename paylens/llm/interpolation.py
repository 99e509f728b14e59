"""Log probability of texts under a bigram model with deleted interpolation.

The probability of a token is a mixture of three estimates: its share after the
token before it, its share of all tokens, and a uniform one for unseen tokens.
The mixture weights depend on how often the context was seen (one set for each
power of two) and are learned by expectation-maximisation on held-out counts:
a block of texts is explained with the counts of all other blocks.

All n-grams of the corpus are counted; the tables are never held in one place.
Texts are dealt to blocks by key.  Each block asks for the counts of its
distinct n-grams, which are dealt to shares by hash, summed, and sent back in
the order of the question.  A frequent word is one question a block, so it
cannot overload a task.

Tokens are words (A-Z folded) and one end mark per text.  NULL and empty texts
have the end mark only.  Repeated rows count and are scored as often as they
occur.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import texts
from paylens.session import cut_lineage, released_shuffles, ship_package

BLOCK_BYTES = 8 << 20
LEAST_BLOCKS = 16
STEPS = 4  # steps an octave when probabilities are grouped for learning the weights
_END, _PAIR = np.uint64(0x5851F42D4C957F2D), np.uint64(0xA0761D6478BD642F)


@dataclass
class Grams:
    """Tokens of a block and its distinct n-grams (pairs have an odd key)."""

    keys: np.ndarray
    one: np.ndarray  # position in ``keys`` of each token
    two: np.ndarray  # position in ``keys`` of each token with the one before it
    before: np.ndarray  # position in ``keys`` of the token before; the end mark for the first
    text: np.ndarray  # text of each token


def grams(column: pa.Array) -> Grams:
    parts, sizes = [], []
    for _, _, data, bounds in texts.chunks(column):
        words = texts.words(data, bounds)
        n = np.diff(words.at)
        row = np.full(len(words) + len(n), _END)
        row[np.arange(len(words)) + words.text] = words.hashes()
        parts.append(row)
        sizes.append(n + 1)
    size = np.concatenate(sizes) if sizes else np.empty(0, np.int64)
    token = (np.concatenate(parts) if parts else np.empty(0, np.uint64)) & ~np.uint64(1)
    previous = np.concatenate(([_END], token[:-1])) & ~np.uint64(1) if len(token) else token
    pair = texts.mix(previous * _PAIR + token) | np.uint64(1)
    keys, place = np.unique(np.concatenate((token, pair)), return_inverse=True)
    one = place[:len(token)]
    # every text starts after an end mark, the previous text's or the one put before the first
    end = np.searchsorted(keys, _END & ~np.uint64(1))
    return Grams(keys, one, place[len(token):], np.concatenate(([end], one[:-1])) if len(one) else one,
                 np.repeat(np.arange(len(size)), size))


def _pack(values: np.ndarray) -> bytes:
    """Counts in the narrowest whole number type that holds them."""
    most = int(values.max(initial=0))
    return values.astype("<u1" if most < 1 << 8 else "<u2" if most < 1 << 16 else "<u4" if most < 1 << 32 else "<u8").tobytes()


def _unpack(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{len(packed) // n}").astype(np.int64) if n else np.empty(0, np.int64)


def _own_counts(found: Grams, trained: np.ndarray) -> np.ndarray:
    used = trained[found.text]
    return np.bincount(np.concatenate((found.one[used], found.two[used])), minlength=len(found.keys))


def _questions(table: pa.Table, shares: int) -> pa.Table:
    found = grams(table["text"])
    counts = _own_counts(found, table["trained"].to_numpy())
    share = ((found.keys >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)
    cuts = np.searchsorted(share, np.arange(shares + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table({"share": pa.array(full, pa.int64()), "block": pa.array([table["block"][0].as_py()] * len(full), pa.int64()),
                     "keys": pa.array([found.keys[cuts[s]:cuts[s + 1]].tobytes() for s in full], pa.binary()),
                     "counts": pa.array([_pack(counts[cuts[s]:cuts[s + 1]]) for s in full], pa.binary())})


def _answers(table: pa.Table) -> pa.Table:
    """Total count of every n-gram asked for, by block; block -1 holds the tokens and distinct words of the share."""
    asked = [np.frombuffer(k, "<u8") for k in table["keys"].to_pylist()]
    counts = [_unpack(c, len(k)) for c, k in zip(table["counts"].to_pylist(), asked)]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)
    words = total[keys & np.uint64(1) == 0]
    cuts = np.cumsum([0, *map(len, asked)])
    answers = [_pack(total[place[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
    share = table["share"][0].as_py()
    return pa.table({"block": pa.array([*table["block"].to_pylist(), -1], pa.int64()), "share": pa.array([share] * (len(asked) + 1), pa.int64()),
                     "n": pa.array([*map(len, asked), int(words.sum())], pa.int64()),
                     "words": pa.array([None] * len(asked) + [int((words > 0).sum())], pa.int64()),
                     "counts": pa.array([*answers, None], pa.binary())})


def _totals(answers: pa.Table) -> np.ndarray:
    rows = sorted(zip(answers["share"].to_pylist(), answers["n"].to_pylist(), answers["counts"].to_pylist()))
    return np.concatenate([_unpack(c, n) for _, n, c in rows]) if rows else np.empty(0, np.int64)


def _estimates(found: Grams, total: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context class, share after the context and share of all tokens, for each token."""
    context = total[found.before]
    return (np.frexp(context.astype(float))[1], total[found.two] / np.maximum(context, 1), total[found.one] / max(tokens, 1))


def learn_weights(groups, uniform: float, rounds: int = 200) -> np.ndarray:
    """Weights (context class x 3) that make grouped held-out tokens likeliest.

    ``groups`` has columns ``context``, ``two``, ``one`` (logarithms to base two
    in steps of 1 / ``STEPS``; -4000 for zero) and ``n``.
    """
    weights = np.tile([0.3, 0.6, 0.1], (65, 1))
    if not len(groups):
        return weights
    context, n = groups["context"].to_numpy(int), groups["n"].to_numpy(float)
    p = np.stack([np.where(groups[c] > -4000, np.exp2(groups[c].to_numpy(float) / STEPS), 0) for c in ("two", "one")] + [np.full(len(n), uniform)], 1)
    for _ in range(rounds):
        part = weights[context] * p
        part *= (n / part.sum(1))[:, None]
        sums = np.stack([np.bincount(context, part[:, j], 65) for j in range(3)], 1)
        # a hundredth of a token each keeps every estimate possible in classes with little evidence
        weights = np.where(sums.sum(1, keepdims=True) > 0, (sums + 0.01) / (sums + 0.01).sum(1, keepdims=True), weights)
    return weights


def score(docs: DataFrame, trained: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    Rows where ``trained`` is true are learned from.  ``base_score`` is the
    log10 probability under single-token counts plus one, ``score`` that of the
    interpolated model.
    """
    spark = docs.sparkSession
    ship_package(spark)
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    given = docs.select(F.col(f"`{key}`").alias("key"), value.alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    size = given.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(LEAST_BLOCKS, size // BLOCK_BYTES)
    dealt = given.withColumn("block", F.pmod(F.xxhash64(F.coalesce(F.col("key").cast("string"), F.col("text"))), F.lit(blocks)))
    questions = dealt.groupBy("block").applyInArrow(lambda t: _questions(t, blocks), "share long, block long, keys binary, counts binary")
    answers = cut_lineage(questions.groupBy("share").applyInArrow(_answers, "block long, share long, n long, words long, counts binary"))
    sums = answers.where("block = -1").agg(F.sum("n"), F.sum("words")).first()
    tokens, distinct = sums[0] or 0, sums[1] or 0
    uniform = 1 / (distinct + 1)

    def groups(part: pa.Table, told: pa.Table) -> pa.Table:
        found, trained = grams(part["text"]), part["trained"].to_numpy()
        own = _own_counts(found, trained)
        context, two, one = _estimates(found, _totals(told) - own, tokens - int(trained[found.text].sum()))
        with np.errstate(divide="ignore"):
            steps = [np.where(p > 0, np.round(np.log2(p) * STEPS), -4000).astype(np.int64) for p in (two, one)]
        used = trained[found.text]
        code, n = np.unique((context[used].astype(np.int64) << 32) | (-steps[0][used] << 16) | -steps[1][used], return_counts=True)
        return pa.table({"context": code >> 32, "two": -(code >> 16 & 0xFFFF), "one": -(code & 0xFFFF), "n": n})

    counted = _with_answers(dealt.select("block", "text", "trained"), answers.where("block >= 0"), groups, "context long, two long, one long, n long")
    # classes and steps bound the number of rows, whatever the size of the corpus
    weights = learn_weights(counted.groupBy("context", "two", "one").agg(F.sum("n").alias("n")).toPandas(), uniform)

    def scored(part: pa.Table, told: pa.Table) -> pa.Table:
        found, total = grams(part["text"]), _totals(told)
        context, two, one = _estimates(found, total, tokens)
        w = weights[context]
        n, count = part.num_rows, total[found.one]
        return pa.table({key: part["key"], "n_tokens": np.bincount(found.text, minlength=n),
                         "n_known": np.bincount(found.text, count > 0, n).astype(np.int64), "train_tokens": np.full(n, tokens, np.int64),
                         "base_score": np.bincount(found.text, np.log10((count + 1) / (tokens + distinct + 1)), n),
                         "score": np.bincount(found.text, np.log10(w[:, 0] * two + w[:, 1] * one + w[:, 2] * uniform), n)})

    kind = docs.schema[key].dataType.simpleString()
    return _with_answers(dealt, answers.where("block >= 0"), scored,
                         f"`{key}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _with_answers(dealt: DataFrame, answers: DataFrame, work, schema: str) -> DataFrame:
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)


def held_out() -> Column:
    """The fold of ``doc_id`` that the model does not learn from."""
    return texts.fold_of(F.col("doc_id"), 7) == 2


def score_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document, by a model of six of seven folds."""
    with released_shuffles(spark):
        scored = score(texts.documents(spark, base_dir), ~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
