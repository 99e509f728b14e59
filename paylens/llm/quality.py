"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a new policy (a named, versioned choice of
rules) or an ablation is a bitwise test over stored numbers; texts are not read
again.

Documents with a NULL, empty or blank text have zero words and fail
``too_short``.  Repeated rows are judged one by one; extra columns pass through
``measure`` only if named in ``keep``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import texts

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition on the measurements; ``bit`` never changes once data are stored."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A version of the filter: a document is kept if none of these rules fails."""

    version: str
    rules: tuple[str, ...]


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "4 * n_symbols > n_words"),
    Rule(3, "repeated_lines", "10 * n_dup_lines > 4 * n_lines"),
    Rule(4, "short_words", "word_chars < 2 * n_words"),
    Rule(5, "long_words", "word_chars > 15 * n_words"),
)
BASE = Policy("base", ("too_short", "repeated_phrases"))
STANDARD = Policy("2", tuple(r.name for r in RULES))


def _summed(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries occur twice or more within their text, and which are not the first such."""
    order = np.lexsort((keys, owner))
    k, o = keys[order], owner[order]
    same = (k[1:] == k[:-1]) & (o[1:] == o[:-1])
    again, twice = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, again


def _measured(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    words, rows = texts.words(data, bounds, fold=False), texts.lines(data, bounds)
    n_texts = len(bounds) - 1
    starts_char = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    letters = np.concatenate(([0], np.cumsum(starts_char[words.end] - starts_char[words.start])))
    # lines that hold a word
    holds = np.searchsorted(words.start, rows.end) > np.searchsorted(words.start, rows.start)
    line_hash, line_text = rows.hashes()[holds], rows.text[holds]
    _, again = _repeated(line_hash, line_text)
    # words inside a three-word window that occurs twice or more
    window = texts.chain(words.hashes(), 3)
    whole = words.text[2:] == words.text[:-2] if len(window) else np.empty(0, bool)
    at = np.flatnonzero(whole)
    twice, _ = _repeated(window[at], words.text[at])
    covered = np.zeros(len(words), bool)
    for j in range(3):
        covered[at[twice] + j] = True
    return [np.diff(words.at), letters[words.at[1:]] - letters[words.at[:-1]], _summed(_SYMBOL[data], bounds),
            np.bincount(line_text, minlength=n_texts), np.bincount(line_text[again], minlength=n_texts),
            _summed(covered.astype(np.int64), words.at)]


def measure(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the measurements of each text, one row per row of ``docs``.

    ``n_words``: words; ``word_chars``: code points in them; ``n_symbols``:
    characters of ``#*$%&|<>``; ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one; ``n_repeat_words``: words in
    three-word windows that the text holds twice or more.
    """
    keep = list(keep)
    source = docs.select(*[F.col(c) for c in keep], F.col(text).cast("string").alias("_text"))
    schema = ", ".join([f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep] + [f"{m} bigint" for m in MEASURES])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [_measured(data, bounds) for _, _, data, bounds in texts.chunks(batch.column(len(keep)))]
        found = [np.concatenate([p[m] for p in parts]) if parts else np.empty(0, np.int64) for m in range(len(MEASURES))]
        return pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *[pa.array(x, pa.int64()) for x in found]],
                                          names=[*keep, *MEASURES])

    return texts.map_texts(source, schema, work)


def ledger(measured: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``failed_bits``: bit ``r.bit`` is set where rule ``r`` fails (a NULL condition does not fail)."""
    if len({r.bit for r in rules}) < len(rules) or any(not 0 <= r.bit < 63 for r in rules):
        raise ValueError("rules need distinct bits from 0 to 62")
    bits = F.lit(0).cast("long")
    for r in rules:
        bits = bits.bitwiseOR(F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_bits", bits)


def mask(policy: Policy, rules: Sequence[Rule] = RULES) -> int:
    by_name = {r.name: r.bit for r in rules}
    return sum(1 << by_name[name] for name in policy.rules)


def fails(policy: Policy, rules: Sequence[Rule] = RULES, bits: str = "failed_bits") -> Column:
    """True where a stored ledger row fails a rule of the policy."""
    return F.col(bits).bitwiseAND(F.lit(mask(policy, rules)).cast("long")) != 0


def ablations(kept_ledger: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    ``only`` is what dropping the rule would bring back.  One aggregate over the
    stored bits gives all rules.
    """
    used = [r for r in rules if r.name in policy.rules]
    bits = F.col("failed_bits").bitwiseAND(F.lit(mask(policy, rules)).cast("long"))
    counts = kept_ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit")) for r in used]))
    return (counts.select("bits", "n", each.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("only")))


def rule_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality ledger of all documents with the verdicts of the base and the standard policy."""
    judged = ledger(measure(texts.documents(spark, base_dir)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails(BASE).alias("base_failed"), (~fails(STANDARD)).alias("kept"),
        "n_lines", "failed_bits", F.lit(STANDARD.version).alias("policy"))
