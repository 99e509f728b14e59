"""Exact path-dependent TreeSHAP for the retention forest, as a distributed job.

The forest's nodes (children, split feature and threshold, weight and positive
share) are read from the saved model as a few NumPy arrays per tree (bounded
by the model's size) and broadcast.  Groups of profiles and trees are then
explained side by side, with the path-dependent weights of Lundberg, Erion and
Lee (2018).

Contributions are for the positive-class probability, averaged over trees
as the forest's prediction is, so ``base_value + sum(values)`` equals the
predicted probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.models import trees
from paylens.models.forest import RetentionModel
from paylens.models.prep import ID
from paylens.session import ship_package


def forest_arrays(model: RetentionModel, path: str) -> list[tuple[np.ndarray, ...]]:
    """Per tree: (left, right, feature, threshold, cover, value) arrays indexed by node id.

    ``path`` is where the forest is saved; cover is the weighted training
    count of each node and value the positive share of its rows.
    """
    return trees.load(SparkSession.getActiveSession(), path, len(model.feature_names())).trees


def expected_value(tree: tuple[np.ndarray, ...]) -> float:
    """Cover-weighted mean leaf value of one tree."""
    left, _, _, _, cover, value = tree
    leaves = left < 0
    return float((cover[leaves] * value[leaves]).sum() / cover[0])


def tree_shap(x: np.ndarray, tree: tuple[np.ndarray, ...], phi: np.ndarray, chunk: int = 128) -> None:
    """Add one tree's path-dependent SHAP values for rows ``x`` (R x M) into ``phi`` (R x M).

    Let a leaf's value count with the product of ``z + t (o - z)`` over the
    features of its path, where ``z`` is the share of training rows and ``o``
    (0 or 1) the share of this row that the feature's splits let through.  A
    feature's SHAP value is the integral over ``t`` from 0 to 1 of the derivative
    by that feature.  That is a polynomial, so a few Gauss-Legendre points give it
    exactly, and all nodes of a level are worked out at once.
    """
    left, right, feat, thr, cover, value = tree
    n, levels, at = len(left), [], np.zeros(1, np.int64)
    parent, split, goes_left = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, bool)
    # the node behind the latest split on each feature; the root stands for none
    latest, before, z = np.zeros((n, x.shape[1]), np.int64), np.zeros(n, np.int64), np.ones(n)
    while len(at := at[left[at] >= 0]):
        above = np.concatenate([at, at])
        goes_left[left[at]] = True
        at = np.concatenate([left[at], right[at]])
        parent[at], split[at] = above, feat[above]
        before[at] = latest[above, split[at]]
        z[at] = z[before[at]] * cover[at] / cover[above]
        latest[at] = latest[above]
        latest[at, split[at]] = at
        levels.append(at)
    if not levels:
        return
    points, shares = np.polynomial.legendre.leggauss(int((latest > 0).sum(1).max()) // 2 + 1)
    by_feature = np.zeros((x.shape[1], n))
    by_feature[split[1:], np.arange(1, n)] = 1.0
    # nodes in order of their levels, so that a level is a slice: left children first, then right ones
    order = np.concatenate([[0], *levels])
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    ends = np.cumsum([1, *map(len, levels)])
    slices = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
    by_feature, split, goes_left, z, leaf_value = by_feature[:, order], split[order], goes_left[order], z[order], np.where(left < 0, value, 0.0)[order]
    parent, before, limit = place[parent[order]], place[before[order]], thr[parent[order]]
    for start in range(0, len(x), chunk):
        rows = x[start:start + chunk].T
        o = np.ones((n, rows.shape[1]))
        o_before = np.ones_like(o)
        for at in slices:
            o_before[at] = o[before[at]]
            o[at] = o_before[at] * ((rows[split[at]] <= limit[at, None]) == goes_left[at, None])
        step, below, part, total = np.empty_like(o), np.ones_like(o), np.empty_like(o), np.zeros_like(o)
        for t, share in zip((points + 1) / 2, shares / 2):
            # a feature's factor and slope have one value where its splits let the row through and one where not
            shut, through = z * (1 - t), z * (1 - t) + t
            never, no_more, still = shut / shut[before], shut / through[before], through / through[before]
            np.multiply(o_before, (no_more - never)[:, None], out=step)
            step += np.multiply(o, (still - no_more)[:, None], out=part)
            step += never[:, None]
            below[0] = 1.0
            for at in slices:
                np.multiply(below[parent[at]], step[at], out=below[at])
            below *= leaf_value[:, None]
            for at in reversed(slices):
                half = (at.start + at.stop) // 2
                below[parent[at.start:half]] = below[at.start:half] + below[half:at.stop]
            slope_shut, slope_through = -1 / (1 - t), (1 - z) / through
            np.multiply(o_before, share * (slope_shut - slope_through[before])[:, None], out=step)
            step += np.multiply(o, share * (slope_through - slope_shut)[:, None], out=part)
            total += np.multiply(below, step, out=part)
        phi[start:start + chunk] += (by_feature @ total).T


def forest_shap(x: np.ndarray, trees: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, float]:
    """Mean SHAP values over the trees, and the mean expected value (the base value)."""
    phi = np.zeros_like(x, dtype=float)
    for t in trees:
        tree_shap(x, t, phi)
    return phi / len(trees), float(np.mean([expected_value(t) for t in trees]))


def shap_values(model: RetentionModel, model_path: str, profiles: DataFrame, batch_rows: int = 512,
                trees_per_task: int = 5) -> DataFrame:
    """Long table (id, feature, value, base_value) of contributions for every profile row given.

    TreeSHAP costs a walk over every node of a tree for each batch of rows,
    almost independently of the batch size.  The work is therefore split into
    (row batch, tree chunk) groups: rows are hashed into batches of about
    ``batch_rows``, each batch is paired with chunks of ``trees_per_task``
    trees, each group is explained by ``applyInPandas`` (a group holds one
    batch of rows), and the partial values are summed per (id, feature).
    """
    spark = profiles.sparkSession
    ship_package(spark)
    forest = forest_arrays(model, model_path)
    names = model.feature_names()
    n_trees = len(forest)
    chunks = -(-n_trees // trees_per_task)
    base = float(np.mean([expected_value(t) for t in forest]))
    shared = spark.sparkContext.broadcast((forest, names))
    assembled = model.assemble(profiles).select(F.col(ID).alias("_id"), vector_to_array("features_vec").alias("_x"))
    n_rows = assembled.count()
    batches = max(1, -(-n_rows // batch_rows))
    work = assembled.select("_id", "_x", F.pmod(F.xxhash64("_id"), F.lit(batches)).alias("_b"),
                            F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_c"))

    def explain_group(pdf: pd.DataFrame) -> pd.DataFrame:
        forest, feature_names = shared.value
        c = int(pdf["_c"].iloc[0])
        part = forest[c * trees_per_task:(c + 1) * trees_per_task]
        x = np.stack(pdf["_x"].to_numpy())
        phi = np.zeros_like(x, dtype=float)
        for t in part:
            tree_shap(x, t, phi)
        return pd.DataFrame({
            "_id": np.repeat(pdf["_id"].to_numpy(), len(feature_names)),
            "feature": np.tile(np.array(feature_names, dtype=object), len(pdf)),
            "_s": phi.reshape(-1),
        })

    # few rows with much work each: spread by groups, not by size
    tasks = min(batches * chunks, 4 * spark.sparkContext.defaultParallelism)
    partial = work.repartition(tasks, "_b", "_c").groupBy("_b", "_c").applyInPandas(explain_group, "_id string, feature string, _s double")
    summed = partial.groupBy("_id", "feature").agg((F.sum("_s") / F.lit(float(n_trees))).alias("value"))
    return summed.select(F.col("_id").alias(ID), "feature", "value", F.lit(base).alias("base_value"))


def shap_mean_abs(values: DataFrame, k: int = 10) -> DataFrame:
    """Mean |value| per feature over the explained rows; the ``k`` largest, ties by feature, ranked."""
    per = values.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    top = per.orderBy(F.desc("mean_abs"), F.asc("feature")).limit(k)
    # at most k rows
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("mean_abs"), F.asc("feature")))
                          .cast("int"))
