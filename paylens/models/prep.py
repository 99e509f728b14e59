"""Preparation of profile features for the retention model and for clustering.

Every step is "fit, then apply": fitting runs one aggregate whose single small
result (means, deviations, level counts, class counts) is the step's
parameters; applying is a projection of built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.operators.ordered import fitted_row, running_totals
from paylens.schema import CMS, LABEL, NUMERIC_FEATURES, SKEWED_FEATURES

ID = CMS.id


def filled(features: DataFrame, cols=NUMERIC_FEATURES) -> DataFrame:
    """NULL numeric features become 0."""
    return features.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols})


@dataclass(frozen=True)
class Standardizer:
    """Centre and scale columns with means and population deviations fitted on chosen rows."""

    means: dict[str, float]
    stds: dict[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, cols=NUMERIC_FEATURES) -> Standardizer:
        r = fitted_row(rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                                *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]))
        means = {c: float(r[f"m_{c}"] or 0.0) for c in cols}
        # a constant column is divided by 1
        stds = {c: (float(r[f"s_{c}"]) if r[f"s_{c}"] else 1.0) for c in cols}
        return cls(means, stds)

    def column(self, c: str) -> Column:
        return (F.col(c) - F.lit(self.means[c])) / F.lit(self.stds[c])

    def transform(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        return df.withColumns({f"{prefix}{c}": self.column(c) for c in self.means})


def standardize_features(features: DataFrame, fit_rows: DataFrame | None = None,
                         cols=NUMERIC_FEATURES) -> DataFrame:
    """z-scores of the eleven numeric features (NULL as 0), fitted on ``fit_rows`` (default all)."""
    data = filled(features, cols)
    scaler = Standardizer.fit(filled(fit_rows, cols) if fit_rows is not None else data, cols)
    return scaler.transform(data).select(ID, *[f"z_{c}" for c in cols])


def clustering_features(features: DataFrame) -> DataFrame:
    """Clustering points: NULL as 0, log1p on the skewed columns, then population z-scores.

    Amounts of -1 or less (more paid back than received) have no logarithm and count as 0 too.
    """
    data = filled(features).withColumns({c: F.coalesce(F.log1p(F.col(c)), F.lit(0.0)) for c in SKEWED_FEATURES})
    scaler = Standardizer.fit(data)
    return scaler.transform(data, prefix="c_").select(ID, *[f"c_{c}" for c in NUMERIC_FEATURES])


INFREQUENT = "infrequent"


@dataclass(frozen=True)
class LevelEncoder:
    """Specialty levels: frequent values are their own level, rare ones pool, unseen ones are NULL."""

    frequent: tuple[str, ...]
    rare: tuple[str, ...] = field(default=())
    column: str = "specialty"

    @classmethod
    def fit(cls, rows: DataFrame, column: str = "specialty", min_frequency: int = 20) -> LevelEncoder:
        # one row per distinct specialty: a short code list
        counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).collect()
        frequent = sorted(r[column] for r in counts if r[column] is not None and r["n"] >= min_frequency)
        rare = sorted(r[column] for r in counts if r[column] is not None and r["n"] < min_frequency)
        return cls(tuple(frequent), tuple(rare), column)

    def level(self) -> Column:
        c = F.col(self.column)
        out = F.lit(None).cast("string")
        if self.rare:
            out = F.when(c.isin(list(self.rare)), F.lit(INFREQUENT)).otherwise(out)
        if self.frequent:
            out = F.when(c.isin(list(self.frequent)), c).otherwise(out)
        return out

    def names(self) -> list[str]:
        return [*self.frequent, *([INFREQUENT] if self.rare else [])]

    def indicators(self) -> list[Column]:
        lv = self.level()
        return [F.when(lv == name, 1.0).otherwise(0.0).alias(f"{self.column}_{name}") for name in self.names()]


def one_hot_specialty(features: DataFrame, fit_rows: DataFrame | None = None,
                      min_frequency: int = 20) -> DataFrame:
    """Specialty level per profile ('infrequent' below ``min_frequency`` fit rows, NULL if unseen)."""
    enc = LevelEncoder.fit(fit_rows if fit_rows is not None else features, "specialty", min_frequency)
    return features.select(ID, "specialty", enc.level().alias("level"))


def class_counts(rows: DataFrame, label: str = LABEL) -> dict[int, int]:
    return {int(r[label]): int(r["n"]) for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def balanced_weight(counts: dict[int, int], label: str = LABEL, n_classes: int = 2) -> Column:
    """Weight ``n / (n_classes * n_class)`` as an expression of the label."""
    n = sum(counts.values())
    out = F.lit(None).cast("double")
    for cls, m in counts.items():
        out = F.when(F.col(label) == cls, F.lit(n / (n_classes * m))).otherwise(out)
    return out


def balanced_class_weights(features: DataFrame) -> DataFrame:
    """Each profile's weight, inversely proportional to the size of its class."""
    counts = class_counts(features)
    return features.select(ID, LABEL, balanced_weight(counts).cast("double").alias("weight"))


def _hash_order(seed: int) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(ID)))


def stratified_split(features: DataFrame, test_fraction: float = 0.25, seed: int = 0,
                     label: str = LABEL) -> DataFrame:
    """Assign each profile to 'train' or 'test', keeping the class ratio in both.

    The test set has ``ceil(test_fraction * n)`` rows, shared among classes
    by largest remainder; within a class, profiles are ranked by a seeded
    hash of the id (range-partitioned, no single-task window).
    """
    counts = class_counts(features, label)
    n = sum(counts.values())
    n_test = int(np.ceil(test_fraction * n))
    exact = {c: test_fraction * m for c, m in counts.items()}
    take = {c: int(np.floor(v)) for c, v in exact.items()}
    order = sorted(counts, key=lambda c: (-(exact[c] - take[c]), c))
    for c in order[: n_test - sum(take.values())]:
        take[c] += 1
    ranked = running_totals(features.select(ID, label, _hash_order(seed).alias("_h")),
                            [F.asc("_h"), F.asc(ID)], by=[label], rank_name="_r")
    limit = None
    for c, t in take.items():
        cond = (F.col(label) == c) & (F.col("_r") <= t)
        limit = cond if limit is None else (limit | cond)
    split = F.when(limit, "test").otherwise("train") if limit is not None else F.lit("train")
    return ranked.select(ID, label, split.alias("split"))


def stratified_folds(features: DataFrame, n_folds: int = 5, label: str = LABEL) -> DataFrame:
    """Unshuffled stratified folds: within each class, profiles in id order fill folds 0..k-1 in turn.

    Per-fold class counts follow the interleaved allocation of the sorted
    labels, so they differ by at most one between folds.
    """
    counts = class_counts(features, label)
    classes = sorted(counts)
    y_sorted = np.repeat(np.arange(len(classes)), [counts[c] for c in classes])
    alloc = np.array([np.bincount(y_sorted[i::n_folds], minlength=len(classes)) for i in range(n_folds)])
    ranked = running_totals(features.select(ID, label), [F.asc(ID)], by=[label], rank_name="_r")
    fold = None
    for ci, c in enumerate(classes):
        bounds = np.cumsum(alloc[:, ci])
        expr = None
        for f in range(n_folds):
            cond = F.col("_r") <= int(bounds[f])
            expr = F.when(cond, F.lit(f)) if expr is None else expr.when(cond, F.lit(f))
        fold = F.when(F.col(label) == c, expr) if fold is None else fold.when(F.col(label) == c, expr)
    return ranked.select(ID, label, fold.cast("int").alias("fold"))


def explanation_sample(features: DataFrame, n: int = 500, seed: int = 0) -> DataFrame:
    """Up to ``n`` distinct profiles drawn without replacement by a seeded hash (a top-n by hash)."""
    return features.select(ID, _hash_order(seed + 1).alias("_h")).orderBy("_h", ID).limit(n).select(ID)
