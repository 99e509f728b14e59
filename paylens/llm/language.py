"""Language of a text and of the spans inside it.

Each word gets one score per language from hashed features (the word and its
first bytes).  The word's script narrows the candidates: a language that was
never seen in that script is out for that word.  The best labelling of all words
under a penalty for every change of language (Viterbi) gives the spans; the
language with the most words in them names the text.

Most texts hold one language.  For these the labelling is known without the
dynamic programme: if no run of words favours another language over the best
one by more than the penalty, no change can pay.  Only the others are decoded
word by word.

NULL texts and texts without a letter are ``und`` with score 0 and no spans.
Rows are judged one by one, so repeated rows get equal results.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import texts

BUCKETS = 1 << 17
SWITCH = 12.0  # nats of evidence that a change of language must bring
_OUT = -8.0  # score of a language that does not use the word's script
_STARTS = (2, 3, 4)
UNKNOWN = "und"

# Unicode ranges of scripts. Where a word mixes scripts, the later one counts, so kana marks Japanese text.
SCRIPTS = [
    ("Latin", [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)]),
    ("Greek", [(0x370, 0x3FF), (0x1F00, 0x1FFF)]),
    ("Cyrillic", [(0x400, 0x52F)]),
    ("Armenian", [(0x531, 0x58F)]),
    ("Hebrew", [(0x591, 0x5FF)]),
    ("Arabic", [(0x620, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFC)]),
    ("Devanagari", [(0x900, 0x97F)]),
    ("Bengali", [(0x980, 0x9FF)]),
    ("Gurmukhi", [(0xA00, 0xA7F)]),
    ("Gujarati", [(0xA80, 0xAFF)]),
    ("Odia", [(0xB00, 0xB7F)]),
    ("Tamil", [(0xB80, 0xBFF)]),
    ("Telugu", [(0xC00, 0xC7F)]),
    ("Kannada", [(0xC80, 0xCFF)]),
    ("Malayalam", [(0xD00, 0xD7F)]),
    ("Sinhala", [(0xD80, 0xDFF)]),
    ("Thai", [(0xE00, 0xE7F)]),
    ("Lao", [(0xE80, 0xEFF)]),
    ("Tibetan", [(0xF00, 0xFFF)]),
    ("Burmese", [(0x1000, 0x109F)]),
    ("Georgian", [(0x10A0, 0x10FF), (0x1C90, 0x1CBF)]),
    ("Ethiopic", [(0x1200, 0x139F)]),
    ("Khmer", [(0x1780, 0x17FF)]),
    ("Mongolian", [(0x1800, 0x18AF)]),
    ("Han", [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)]),
    ("Kana", [(0x3041, 0x30FF), (0x31F0, 0x31FF), (0xFF66, 0xFF9D)]),
    ("Hangul", [(0x1100, 0x11FF), (0x3131, 0x318E), (0xAC00, 0xD7AF)]),
]
_RANGES = np.array(sorted((low, high, i + 1) for i, (_, ranges) in enumerate(SCRIPTS) for low, high in ranges))
_ASCII = np.zeros(256, np.int8)
_ASCII[65:91] = _ASCII[97:123] = 1
KEYS = BUCKETS + len(SCRIPTS) + 1  # features, then scripts; script 0 is none (digits, marks)


def scripts_of(data: np.ndarray) -> np.ndarray:
    """Script of the character that starts at each byte (position in ``SCRIPTS`` plus 1); 0 inside characters and for non-letters."""
    out = _ASCII[data]
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        first = data[at].astype(np.int64)
        size = 2 + (first >= 0xE0) + (first >= 0xF0)
        code = first & (0x7F >> size)
        for k in range(1, 4):
            longer = size > k
            code[longer] = code[longer] << 6 | data[at[longer] + k] & 0x3F
        near = np.maximum(np.searchsorted(_RANGES[:, 0], code, "right") - 1, 0)
        out[at] = np.where((code >= _RANGES[near, 0]) & (code <= _RANGES[near, 1]), _RANGES[near, 2], 0)
    return out


@dataclass
class LanguageModel:
    """``scores``: feature bucket x language, relative to their mean, which ``common`` holds against pure chance;
    ``uses``: script x language. Its size depends on the languages only."""

    names: list[str]
    scores: np.ndarray
    common: np.ndarray
    uses: np.ndarray


def _features(words: texts.Pieces, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of each word (one row per kind) and its script."""
    kinds = [words.hashes(), *[words.prefixes(k) for k in _STARTS]]
    buckets = np.stack([(k >> np.uint64(40)).astype(np.int64) % BUCKETS for k in kinds])
    script = np.maximum.reduceat(scripts_of(data), words.start) if len(words) else np.empty(0, np.int8)
    return buckets, script


def count_features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of all features and scripts (keys from ``BUCKETS`` on) in some texts."""
    total = np.zeros(KEYS, np.int64)
    for _, _, data, bounds in texts.chunks(text):
        buckets, script = _features(texts.words(data, bounds), data)
        total += np.bincount(np.append(buckets.ravel(), BUCKETS + script.astype(np.int64)), minlength=len(total))
    keys = np.flatnonzero(total)
    return keys, total[keys]


def model_from_counts(names: list[str], table: np.ndarray) -> LanguageModel:
    """``table``: feature or script key x language."""
    seen, scripts = table[:BUCKETS], table[BUCKETS:]
    scores = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    mean = scores.mean(1) if names else np.zeros(BUCKETS)
    scores -= mean[:, None]
    return LanguageModel(names, scores.astype(np.float32), (mean + np.log(BUCKETS)).astype(np.float32), scripts > 0.01 * scripts.sum(0))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = 1000,
        seed: int = 1) -> LanguageModel:
    """Count features of about ``texts_per_language`` whole texts of each language.

    The sample is drawn by a hash of the text, so it does not depend on
    partitioning.  Rows without text or language are ignored.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return model_from_counts([], np.zeros((KEYS, 0)))
    share = F.lit(1.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, texts_per_language / n))).otherwise(share)
    # a share of the texts by hash
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000

    def count(batch: pa.RecordBatch):
        owner = np.array(batch.column(0).to_pylist(), object)
        for name in sorted(set(owner)):
            keys, n = count_features(batch.column(1).filter(pa.array(owner == name)))
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys), pa.string()), pa.array(keys), pa.array(n)],
                                             names=["lang", "key", "n"])

    # as Arrow: there may be a row for each feature and language, far larger as Python objects
    counts = texts.map_texts(rows.where(drawn), "lang string, key bigint, n bigint", count) \
        .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    names = list(sizes)
    table = np.zeros((KEYS, len(names)))
    table[counts["key"].to_numpy(), pc.index_in(counts["lang"], pa.array(names, pa.string())).to_numpy()] = counts["n"].to_numpy()
    return model_from_counts(names, table)


def _decode(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labelling with the largest sum of scores less ``penalty`` for each change."""
    best, back = scores[0].tolist(), []
    for row in scores[1:].tolist():
        top = max(range(len(best)), key=best.__getitem__)
        switch = best[top] - penalty
        back.append([top if switch > b else i for i, b in enumerate(best)])
        best = [max(b, switch) + s for b, s in zip(best, row)]
    label = max(range(len(best)), key=best.__getitem__)
    path = [label]
    for step in reversed(back):
        label = step[label]
        path.append(label)
    return np.array(path[::-1])


def word_scores(model: LanguageModel, words: texts.Pieces, data: np.ndarray) -> np.ndarray:
    """Log-likelihood of each word in each language, relative to the languages' mean."""
    buckets, script = _features(words, data)
    scores = np.zeros((len(words), len(model.names)), np.float32)
    for row in buckets:
        scores += model.scores[row]
    scores *= np.float32(1 / len(buckets))
    uses = model.uses[script]
    scores[~uses & uses.any(1)[:, None]] = _OUT
    scores[script == 0] = 0
    return scores


def label_words(model: LanguageModel, data: np.ndarray, bounds: np.ndarray, penalty: float = SWITCH):
    """(words, label of each word, posterior of each text's best single language)."""
    words = texts.words(data, bounds)
    n_langs, n = len(model.names), len(words)
    scores = word_scores(model, words, data)
    total = np.concatenate((np.zeros((1, n_langs)), np.cumsum(scores, 0, dtype=np.float64)))
    sums = total[words.at[1:]] - total[words.at[:-1]]
    best = sums.argmax(1)
    top = sums[np.arange(len(best)), best]
    sure = 1 / np.exp(np.maximum(sums - top[:, None], -50)).sum(1)
    labels = best[words.text]
    # the largest gain of any run of words over the text's best language; runs cannot cross texts, since each text's
    # sums are moved below those of the text before
    ahead = scores - np.take_along_axis(scores, labels[:, None], 1) if n else scores
    run = np.concatenate((np.zeros((1, n_langs)), np.cumsum(ahead, 0, dtype=np.float64)))
    mixed = np.zeros(len(best), bool)
    if n:
        span = float(run.max() - run.min()) + 1
        inner = run[1:] - span * words.text[:, None]
        start = run[:-1] - span * words.text[:, None]
        gains = (inner - np.minimum.accumulate(start, 0)).max(1)
        np.logical_or.at(mixed, words.text, gains > penalty)
    for t in np.flatnonzero(mixed):
        labels[words.at[t]:words.at[t + 1]] = _decode(scores[words.at[t]:words.at[t + 1]], penalty)
    return words, labels, sure


def fit_of_texts(model: LanguageModel, data: np.ndarray, words: texts.Pieces, labels: np.ndarray) -> np.ndarray:
    """Mean log-likelihood of each text's words in the languages of their spans, against pure chance.

    Words of a learned language consist of features that are frequent in it, so
    the mean is well above 0, however many languages a text has.
    """
    buckets, script = _features(words, data)
    gain = sum(model.scores[row, labels] + model.common[row] for row in buckets) / len(buckets)
    lettered, n = script > 0, len(words.at) - 1
    count = np.bincount(words.text[lettered], minlength=n)
    return np.bincount(words.text[lettered], gain[lettered], n) / np.maximum(count, 1)


SPANS = "array<struct<first: bigint, last: bigint, lang: string>>"


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = SWITCH,
             keep_fit: bool = False) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``spans`` (word positions and language of each span).

    ``score`` is the share of words in the named language times the posterior
    of that language for the whole text.  ``keep_fit`` adds ``fit``: how well the
    words fit the languages of their spans (see ``fit_of_texts``).  Existing columns of these names are
    replaced; all others stay.
    """
    value = F.col(f"`{text}`").cast("string")
    lettered = F.when(F.coalesce(value.rlike(r"\p{L}"), F.lit(False)), value)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(column: pa.Array):
        model = shared.value
        names = pa.array([*model.names, UNKNOWN])
        for i, j, data, bounds in texts.chunks(column):
            n_texts, known = j - i, len(model.names)
            label, score, fits = np.full(n_texts, known), np.zeros(n_texts), np.zeros(n_texts)
            first = last = which = np.empty(0, np.int64)
            at = np.zeros(n_texts + 1, np.int64)
            if known and len(data):
                words, labels, sure = label_words(model, data, bounds, penalty)
                if keep_fit:
                    fits = fit_of_texts(model, data, words, labels)
                counts = np.bincount(words.text * known + labels, minlength=n_texts * known).reshape(n_texts, known)
                full = counts.sum(1) > 0
                label[full] = counts.argmax(1)[full]
                score = counts.max(1) / np.maximum(counts.sum(1), 1) * sure
                cut = np.flatnonzero(np.diff(words.text * known + labels, prepend=-1))
                first, which = cut - words.at[words.text[cut]], labels[cut]
                last = np.append(cut[1:], len(labels)) - 1 - words.at[words.text[cut]]
                at = np.searchsorted(cut, words.at)
            spans = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(first, pa.int64()), pa.array(last, pa.int64()), names.take(pa.array(which, pa.int64()))], ["first", "last", "lang"]))
            yield [names.take(pa.array(label)), pa.array(np.where(label < known, score, 0.0)), spans, *([pa.array(fits)] if keep_fit else [])]

    return texts.add_columns(docs, lettered, {"lang_pred": "string", "score": "double", "spans": SPANS, **({"fit": "double"} if keep_fit else {})}, work)


def held_out() -> Column:
    """The fold of ``doc_id`` that no language model learns from."""
    return texts.fold_of(F.col("doc_id"), 4) == 2


def identify_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model fitted on three of four folds."""
    docs = texts.documents(spark, base_dir)
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
