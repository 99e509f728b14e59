"""Sampling documents so that their tokens meet target shares.

Tokens are summed per cell of (source, language, topic).  Iterative proportional
fitting rakes the cells until every margin has its target share, and each
document is kept with a probability proportional to its cell's weight.  The
expected token shares of the sample then equal the targets.

Every value has a target of its own, however rare; NULL counts as one value.
Up to ``DRIVER_CELLS`` cells are raked on the driver, more of them as a stored
table.  Named shares are met exactly.  Shares from an exponent give way where
they contradict others, as when a language has one source only, and raise no
value more than ``MOST_RAISED`` times against the largest: otherwise one rare
value would leave next to nothing of all others.

Documents without a token are left out.  Copies with the same key are kept or
left out together; without a key the text decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import texts
from paylens.session import cut_lineage

DRIVER_CELLS = 50_000
MOST_RAISED = 10.0
GIVING = 0.9  # part of each correction that a margin which gives way still makes
MISSING = "(none)"
DIMENSIONS = ("source", "lang", "topic")
# the first topic with one of its marks in the text counts
TOPICS = {"licence": ("Licensed under", "licensed under", "License"), "table": (" | ",), "markup": ("###", "***", "$$$", "%%%", "&&&")}
# share ** exponent, normalised: 1 keeps the observed shares, 0 makes all equal
TARGETS: dict[str, float | Mapping[str, float]] = {"source": 0.5, "lang": 0.8, "topic": 1.0}


def topic_of(text: Column, topics: Mapping[str, tuple[str, ...]] = TOPICS) -> Column:
    out = F.lit("prose")
    for name, marks in reversed(topics.items()):
        found = F.lit(False)
        for mark in marks:
            found = found | text.contains(mark)
        out = F.when(found, F.lit(name)).otherwise(out)
    return out


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-6,
         giving: Sequence[bool] = ()) -> np.ndarray:
    """Cell totals whose share in each margin is its target, as near in shape to ``tokens`` as possible.

    ``members[d]`` is each cell's position on margin ``d``.  If no such cells
    exist, the margins marked in ``giving`` come near their targets only;
    without any, an error is raised.
    """
    for powers, rounds in _attempts(giving or [False] * len(targets), 10_000):
        fitted, factors = tokens / tokens.sum(), [np.ones(len(t)) for t in targets]
        for _ in range(rounds):
            worst = 0.0
            for d, (where, target, power) in enumerate(zip(members, targets, powers)):
                now = np.bincount(where, fitted, len(target))
                # a margin that gives way is pulled back by its own factor, so all settle where the pulls balance
                wanted = np.divide(target * factors[d], now, out=np.zeros_like(target), where=now > 0) ** power
                step = np.divide(wanted, factors[d], out=np.zeros_like(target), where=factors[d] > 0)
                worst = max(worst, float(np.abs(now * step - now).max()))
                fitted = fitted * step[where]
                if power < 1:
                    factors[d] = wanted
            if worst < tolerance:
                return fitted
    raise ValueError("the targets contradict each other on these documents")


def _attempts(giving: Sequence[bool], rounds: int) -> list[tuple[list[float], int]]:
    """Powers of the corrections and most rounds: first all exact, then with margins that give way."""
    exact = [1.0] * len(giving)
    return [(exact, rounds // 10), ([GIVING if g else 1.0 for g in giving], rounds)] if any(giving) else [(exact, rounds)]


def rake_stored(cells: DataFrame, keys: Sequence[str], giving: Sequence[bool], tolerance: float = 1e-4, rounds: int = 200) -> DataFrame:
    """``rake`` for a table of any size: adds ``_fitted`` to cells with ``_tokens`` and, for each key, its target."""
    total = cells.agg(F.sum("_tokens")).first()[0]
    for powers, most in _attempts(giving, rounds):
        now = cells.withColumns({"_fitted": F.col("_tokens") / total, **{f"{k}_factor": F.lit(1.0) for k in keys}})
        for _ in range(most):
            worst = 0.0
            for key, power in zip(keys, powers):
                target, factor = F.col(f"{key}_target"), F.col(f"{key}_factor")
                margin = now.groupBy(key, target, factor).agg(F.sum("_fitted").alias("_sum"))
                wanted = F.when(F.col("_sum") > 0, F.pow(target * factor / F.col("_sum"), F.lit(power))).otherwise(0.0)
                step = F.when(factor > 0, F.col("_wanted") / factor).otherwise(0.0)
                margin = cut_lineage(margin.withColumn("_wanted", wanted).select(key, "_wanted", step.alias("_step"), "_sum"))
                worst = max(worst, margin.agg(F.max(F.abs(F.col("_sum") * F.col("_step") - F.col("_sum")))).first()[0])
                now = now.join(margin.drop("_sum"), key).withColumns(
                    {"_fitted": F.col("_fitted") * F.col("_step"), f"{key}_factor": F.col("_wanted") if power < 1 else factor}).drop("_wanted", "_step")
            now = cut_lineage(now)
            if worst < tolerance:
                return now
    raise ValueError("the targets contradict each other on these documents")


def _with_target(cells: DataFrame, key: str, wanted: float | Mapping[str, float]) -> DataFrame:
    """Add the target share of each cell's value of ``key``."""
    margin = cells.groupBy(key).agg(F.sum("_tokens").alias("_n"))
    if isinstance(wanted, Mapping):
        named = cells.sparkSession.createDataFrame([(k, float(v)) for k, v in wanted.items()], f"{key} string, _share double")
        unknown = sorted(r[0] for r in named.join(margin, key, "left_anti").collect())
        if unknown:
            raise ValueError(f"no tokens for {unknown}")
        shares = margin.join(named, key, "left").select(key, F.coalesce("_share", F.lit(0.0)).alias("_share"))
    else:
        part = F.col("_n") / margin.agg(F.max("_n")).first()[0]
        raised = F.least(F.pow(part, F.lit(float(wanted) - 1)), F.lit(MOST_RAISED))
        shares = margin.select(key, (part * raised).alias("_share"))
    whole = shares.agg(F.sum("_share")).first()[0]
    return cells.join(shares.select(key, (F.col("_share") / whole).alias(f"{key}_target")), key)


def mix(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = TARGETS, seed: int = 5,
        keep_measures: bool = False) -> DataFrame:
    """The sampled rows of ``docs`` (with ``doc_id``, ``text``, ``source`` and ``lang``).

    ``targets`` gives each of source, lang and topic either shares by value
    (NULL is ``"(none)"``) or an exponent for the observed shares.
    ``keep_measures`` adds ``topic``, ``n_tokens`` and ``probability``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    named = {"_source": F.coalesce(F.col("source").cast("string"), F.lit(MISSING)),
             "_lang": F.coalesce(F.col("lang").cast("string"), F.lit(MISSING)),
             "_topic": topic_of(text), "_tokens": F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")}
    draw = F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    keys = [f"_{d}" for d in DIMENSIONS]
    # the given columns are renamed, so that they cannot clash with the measures
    marked = docs.select(*[F.col(f"`{c}`").alias(f"given{i}") for i, c in enumerate(docs.columns)],
                         draw.alias("_draw"), *[column.alias(name) for name, column in named.items()]).where("_tokens > 0")
    sums = cut_lineage(marked.groupBy(*keys).agg(F.sum("_tokens").alias("_tokens")))
    n_cells = sums.count()
    result = [F.col(f"given{i}").alias(c) for i, c in enumerate(docs.columns) if not keep_measures or c.lower() not in ("topic", "n_tokens", "probability")]
    if keep_measures:
        result += [F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"), F.col("_probability").alias("probability")]
    if n_cells == 0:
        return marked.withColumn("_probability", F.lit(0.0)).select(*result)
    wanted = [targets.get(dimension, 1.0) for dimension in DIMENSIONS]
    giving = [not isinstance(w, Mapping) for w in wanted]
    cells = sums
    for key, shares in zip(keys, wanted):
        cells = _with_target(cells, key, shares)
    if n_cells <= DRIVER_CELLS:
        local = cells.orderBy(*keys).toPandas()
        members = [local[key].factorize()[0] for key in keys]
        goals = [local.groupby(where)[f"{key}_target"].first().to_numpy() for key, where in zip(keys, members)]
        tokens = local["_tokens"].to_numpy(float)
        weight = rake(tokens, members, goals, giving=giving) / tokens
        local["_probability"] = weight / weight.max()
        table = F.broadcast(docs.sparkSession.createDataFrame(local[[*keys, "_probability"]]))
    else:
        weighed = cut_lineage(cells)
        weighed = rake_stored(weighed, keys, giving).select(*keys, (F.col("_fitted") / F.col("_tokens")).alias("_weight"))
        table = weighed.select(*keys, (F.col("_weight") / weighed.agg(F.max("_weight")).first()[0]).alias("_probability"))
    return marked.join(table, keys).where("_draw < _probability").select(*result)


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents sampled to flatter source and language shares, with the probability of each."""
    docs = texts.documents(spark, base_dir)
    return mix(docs, keep_measures=True).select("doc_id", "source", "lang", "topic", "n_tokens", "probability")
