"""Retention forest: fit on profiles, score, evaluate, cross-fit and rank features.

The model is a random forest over standardised numeric features and one-hot
specialty levels; the preprocessing parameters are fitted on the training rows
only.  Fitted models are saved in the shared folder so that
scoring, explanations and reports reuse one fit.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.models import metrics, trees
from paylens.models.prep import (
    ID,
    LevelEncoder,
    Standardizer,
    class_counts,
    filled,
    stratified_folds,
    stratified_split,
)
from paylens.schema import LABEL, NUMERIC_FEATURES
from paylens.session import is_stored, shared_dir, ship_package


@dataclass(frozen=True)
class ForestSettings:
    """Forest settings; by default 300 trees, at least 5 rows a leaf, balanced classes, seed 0."""

    num_trees: int = 300
    min_instances_per_node: int = 5
    max_depth: int = 30
    max_bins: int = 32
    seed: int = 0
    min_frequency: int = 20
    # rows that one tree is grown on at most: trees grow with them, and a fitted forest is held by
    # the driver and sent to executors.  Each tree gets other rows, so all profiles take part
    max_fit_rows: int = 50_000

    def key(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)


@dataclass
class RetentionModel:
    """A fitted forest with its preprocessing parameters."""

    scaler: Standardizer
    levels: LevelEncoder
    forest: trees.Forest | None

    def feature_names(self) -> list[str]:
        return [*NUMERIC_FEATURES, *[f"specialty_{n}" for n in self.levels.names()]]

    def assemble(self, features: DataFrame) -> DataFrame:
        """Add the model's feature vector ``features_vec`` to profile rows."""
        data = filled(features)
        cols = [self.scaler.column(c).alias(c) for c in NUMERIC_FEATURES] + self.levels.indicators()
        projected = data.select(*[c for c in data.columns if c not in NUMERIC_FEATURES], *cols)
        return VectorAssembler(inputCols=self.feature_names(), outputCol="features_vec",
                               handleInvalid="error").transform(projected)

    def score(self, features: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Profiles with ``p_retained`` (positive-class probability) and ``predicted``."""
        spark = features.sparkSession
        ship_package(spark)
        shared = spark.sparkContext.broadcast(self.forest)

        @F.pandas_udf("double")
        def probability(x: pd.Series) -> pd.Series:
            return pd.Series(shared.value.probability(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

        out = self.assemble(features).select(*features.columns, probability(vector_to_array("features_vec")).alias("p_retained"))
        return out.withColumn("predicted", (F.col("p_retained") >= threshold).cast("int"))


def bounded(train: DataFrame, settings: ForestSettings) -> DataFrame:
    """About ``max_fit_rows`` of the rows, chosen by a hash of their ids; all of them if there are no more."""
    share = settings.max_fit_rows / max(1, train.count())
    return train if share >= 1 else train.where(F.pmod(F.xxhash64(F.lit(settings.seed), ID), F.lit(1 << 30)) < int(share * (1 << 30)))


def candidate_thresholds(data: DataFrame, names: list[str], n_bins: int) -> list[np.ndarray]:
    """Values of each column that part its rows into up to ``n_bins`` about equal bins; indicators part at 0."""
    shares = [i / n_bins for i in range(1, n_bins)]
    found = data.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in NUMERIC_FEATURES]).first()
    return [np.unique(found[c] or [0.0]) if c in NUMERIC_FEATURES else np.zeros(1) for c in names]


def fit_retention_model(train: DataFrame, settings: ForestSettings = ForestSettings()) -> RetentionModel:
    """Fit scaler, level encoder and forest on ``train`` (balanced class weights)."""
    train = train.cache()
    shell = RetentionModel(Standardizer.fit(filled(train)), LevelEncoder.fit(train, "specialty", settings.min_frequency), None)
    names = shell.feature_names()
    edges = candidate_thresholds(shell.assemble(bounded(train, settings)), names, settings.max_bins)
    forest = trees.fit_forest(
        shell.assemble(train), vector_to_array("features_vec"), F.col(LABEL), F.col(ID), edges, class_counts(train),
        num_trees=settings.num_trees, rows_per_tree=settings.max_fit_rows, n_tried=int(np.ceil(len(names) ** 0.5)),
        min_rows=settings.min_instances_per_node, max_depth=settings.max_depth, seed=settings.seed)
    train.unpersist()
    return RetentionModel(shell.scaler, shell.levels, forest)


def fingerprint(df: DataFrame) -> str:
    """Order-independent content digest of a table: row count and the sum of row hashes."""
    r = df.agg(F.count(F.lit(1)).alias("n"),
               F.sum(F.xxhash64(*[F.col(c) for c in df.columns]) % 1000000007).alias("h")).first()
    return f"{r['n']}-{r['h']}"


def store_path(spark: SparkSession, source: str, settings: ForestSettings, tag: str,
               features: DataFrame | None = None) -> str:
    """Where a result that depends on these settings and profiles is kept."""
    content = fingerprint(features) if features is not None else ""
    digest = hashlib.sha1(f"{source}|{settings.key()}|{tag}|{content}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/paylens-forests/{tag}-{digest}"


def save_model(spark: SparkSession, model: RetentionModel, path: str) -> None:
    model.forest.save(spark, f"{path}/forest")
    params = {"means": model.scaler.means, "stds": model.scaler.stds,
              "frequent": list(model.levels.frequent), "rare": list(model.levels.rare)}
    spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1).write.mode("overwrite") \
        .parquet(f"{path}/params")


def load_model(spark: SparkSession, path: str) -> RetentionModel:
    params = json.loads(spark.read.parquet(f"{path}/params").first()["params"])
    model = RetentionModel(Standardizer(params["means"], params["stds"]),
                           LevelEncoder(tuple(params["frequent"]), tuple(params["rare"])), None)
    model.forest = trees.load(spark, f"{path}/forest", len(model.feature_names()))
    return model


def holdout_model_path(features: DataFrame, source: str, settings: ForestSettings = ForestSettings()) -> str:
    """Where the holdout model fitted on these profiles of ``source`` is stored."""
    return store_path(features.sparkSession, source, settings, "holdout", features)


def holdout_model(features: DataFrame, source: str, settings: ForestSettings = ForestSettings(),
                  test_fraction: float = 0.25) -> tuple[RetentionModel, DataFrame]:
    """The forest fitted on the stratified training split (stored and reused), and the split rows."""
    spark = features.sparkSession
    split = stratified_split(features, test_fraction, settings.seed)
    path = holdout_model_path(features, source, settings)
    if is_stored(spark, f"{path}/params"):
        model = load_model(spark, path)
    else:
        train = features.join(split.where(F.col("split") == "train").select(ID), ID, "left_semi")
        model = fit_retention_model(train, settings)
        save_model(spark, model, path)
    return model, split


def train_retention_forest(features: DataFrame, source: str,
                           settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Fit on the 75% split and report n_train, n_test and the holdout ROC AUC."""
    model, split = holdout_model(features, source, settings)
    test = features.join(split.where(F.col("split") == "test").select(ID), ID, "left_semi")
    auc = metrics.roc_auc_by_group(model.score(test).select(F.col(LABEL).alias("label"),
                                                            F.col("p_retained").alias("score")), by=None,
                                   dedupe=False)
    counts = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                 F.count_if(F.col("split") == "test").alias("n_test"))
    auc_v = auc.select("auc").first()["auc"]
    return counts.select("n_train", "n_test", F.lit(auc_v).cast("double").alias("test_auc"))


def score_hcps(features: DataFrame, source: str, settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Every profile scored by the stored holdout model."""
    model, _ = holdout_model(features, source, settings)
    return model.score(features).select(ID, "p_retained", "predicted")


def retention_model_evaluation(features: DataFrame, source: str,
                               settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Holdout metrics of the forest against the majority baseline, one row per metric."""
    spark = features.sparkSession
    model, split = holdout_model(features, source, settings)
    test = features.join(split.where(F.col("split") == "test").select(ID), ID, "left_semi")
    scored = model.score(test).select(F.col(LABEL).alias("label"), F.col("p_retained").alias("score"))
    scored = scored.cache()
    auc = metrics.roc_auc_by_group(scored, by=None, dedupe=False).first()["auc"]
    ap = metrics.average_precision(scored, dedupe=False).first()["average_precision"]
    rep = {r["row"]: r for r in metrics.classification_report(scored, dedupe=False).collect()}
    base = features.agg(F.avg(F.col(LABEL).cast("double")).alias("b")).first()["b"]
    scored.unpersist()
    rows = [("base_rate", base), ("baseline_auc", 0.5), ("forest_auc", auc), ("average_precision", ap),
            ("accuracy", rep["accuracy"]["f1"]), ("macro_f1", rep["macro avg"]["f1"])]
    return spark.createDataFrame([(k, float(v) if v is not None else None) for k, v in rows],
                                 "metric string, value double")


def feature_importance(features: DataFrame, source: str, k: int = 12,
                       settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Impurity importance of the model's features (they sum to 1); the ``k`` largest with rank."""
    spark = features.sparkSession
    model, _ = holdout_model(features, source, settings)
    imp = model.forest.importances()
    pairs = sorted(zip(model.feature_names(), imp), key=lambda t: (-t[1], t[0]))[:k]
    return spark.createDataFrame([(n, float(v), i + 1) for i, (n, v) in enumerate(pairs)],
                                 "feature string, importance double, rank int")


def out_of_fold_scores(features: DataFrame, source: str, n_folds: int = 5,
                       settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Each profile scored by a model fitted on the other folds (folds stratified, unshuffled).

    The scores are stored in the shared folder and reused.
    """
    spark = features.sparkSession
    path = store_path(spark, source, settings, f"oof{n_folds}", features)
    if is_stored(spark, path):
        return spark.read.parquet(path)
    folds = stratified_folds(features, n_folds).select(ID, "fold")
    data = features.join(folds, ID).cache()

    def fold_scores(f: int) -> DataFrame:
        model = fit_retention_model(data.where(F.col("fold") != f).drop("fold"), settings)
        return model.score(data.where(F.col("fold") == f)).select(ID, "fold", "p_retained")

    # one after the other: a fit keeps all executors busy, and the driver holds few forests at once
    for f in range(n_folds):
        fold_scores(f).write.mode("overwrite").parquet(f"{path}-parts/{f}")
    out = reduce(DataFrame.unionByName, [spark.read.parquet(f"{path}-parts/{f}") for f in range(n_folds)])
    out.write.mode("overwrite").parquet(path)
    data.unpersist()
    return spark.read.parquet(path)


def fairness_report(features: DataFrame, source: str, k: int = 6, min_n: int = 50,
                    settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Per large specialty of the profiles: n, retention and out-of-fold AUC."""
    oof = out_of_fold_scores(features, source, settings=settings)
    rows = features.select(ID, "specialty", F.col(LABEL).alias("label")).join(oof, ID)
    return metrics.group_fairness(rows, "specialty", "label", "p_retained", k, min_n)


def retention_model_report(features: DataFrame, source: str,
                           settings: ForestSettings = ForestSettings()) -> DataFrame:
    """Model-card table: holdout metrics under group 'ALL', then n, retention and AUC per specialty."""
    ev = retention_model_evaluation(features, source, settings).select(
        F.lit("ALL").alias("group"), "metric", "value")
    fr = fairness_report(features, source, settings=settings)
    per = fr.select(F.col("specialty").alias("group"), F.inline(F.array(
        F.struct(F.lit("n").alias("metric"), F.col("n").cast("double").alias("value")),
        F.struct(F.lit("retention").alias("metric"), F.col("retention").alias("value")),
        F.struct(F.lit("auc").alias("metric"), F.col("auc").alias("value")))))
    return ev.unionByName(per)
