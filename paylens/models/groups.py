"""A retention model for each specialty, compared with the model that all share.

Where the shared model ranks a specialty's profiles badly, a model of their own
may do better.  Both are judged on the same profiles, each scored by a model
fitted without it.  The specialties' models are kept in a registry, so that new
profiles can be scored by the better model of their specialty.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.models import forest, metrics
from paylens.models.prep import ID, class_counts
from paylens.operators.ordered import running_totals
from paylens.schema import LABEL
from paylens.session import cut_lineage, is_stored

ROWS_PER_PARTITION = 50_000
REPORT_COLUMNS = ["specialty", "n", "retention", "auc_shared", "auc_own", "use_own"]


def specialty_folds(features: DataFrame, n_folds: int = 5) -> DataFrame:
    """``features`` with a ``fold``: within each specialty and class, profiles in id order fill the folds in turn."""
    ranked = running_totals(features.select(ID, "specialty", LABEL), [F.asc(ID)], by=["specialty", LABEL], rank_name="_r")
    return features.join(ranked.select(ID, ((F.col("_r") - 1) % n_folds).cast("int").alias("fold")), ID)


def _scores_without(rows: DataFrame, fold: int, settings: forest.ForestSettings) -> DataFrame:
    """Scores of a fold's profiles by a model fitted on the other folds."""
    train, test = rows.where(F.col("fold") != fold).drop("fold"), rows.where(F.col("fold") == fold).drop("fold")
    classes = class_counts(train)
    if len(classes) < 2:  # nothing to tell apart: everyone gets the only class
        scored = test.withColumn("p_retained", F.lit(float(next(iter(classes), 0))))
    else:
        scored = forest.fit_retention_model(train, settings).score(test)
    return cut_lineage(scored.select("specialty", F.col(LABEL).alias("label"), F.col("p_retained").alias("score")))


def _aucs(scores: DataFrame, name: str) -> DataFrame:
    per = metrics.roc_auc_by_group(scores, by="specialty", dedupe=False, with_all=False)
    return per.select(F.col("group").alias("specialty"), F.col("auc").alias(name))


def fit_specialty_models(features: DataFrame, source: str, n_folds: int = 5, min_n: int = 50,
                         settings: forest.ForestSettings = forest.ForestSettings(), parallelism: int = 4) -> DataFrame:
    """Fit, compare and store a model for each specialty with ``min_n`` profiles and both classes.

    Returns the registry: ``REPORT_COLUMNS`` and the ``path`` of each model.
    It is reused while the profiles and settings are unchanged.
    """
    spark = features.sparkSession
    path = forest.store_path(spark, source, settings, f"specialties{n_folds}-{min_n}", features)
    if is_stored(spark, f"{path}/registry"):
        return spark.read.parquet(f"{path}/registry")
    sizes = features.groupBy("specialty").agg(F.count("*").alias("n"), F.avg(F.col(LABEL).cast("double")).alias("retention")) \
        .where((F.col("n") >= min_n) & (F.col("retention") > 0) & (F.col("retention") < 1))
    # specialties are a code list; each of these stands for a model to fit
    groups = sizes.select("specialty", "n").orderBy("specialty").collect()
    if not groups:
        return spark.createDataFrame([], "specialty string, n long, retention double, auc_shared double, auc_own double, use_own boolean, path string")
    rows = cut_lineage(specialty_folds(features, n_folds))
    own = [rows.where(F.col("specialty") == g.specialty).coalesce(1 + g.n // ROWS_PER_PARTITION) for g in groups]

    def keep(i: int) -> None:
        forest.save_model(spark, forest.fit_retention_model(own[i].drop("fold"), settings), f"{path}/{i}")

    # the fits are independent Spark jobs; submitting several at a time keeps the executors busy
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        kept = [pool.submit(keep, i) for i in range(len(groups))]
        scored = [pool.submit(_scores_without, part, fold, settings) for part in own for fold in range(n_folds)]
        [k.result() for k in kept]
        alone = reduce(DataFrame.unionByName, [s.result() for s in scored])
    shared = forest.out_of_fold_scores(features, source, settings=settings).select(ID, F.col("p_retained").alias("score"))
    together = features.select(ID, "specialty", F.col(LABEL).alias("label")).join(shared, ID).join(sizes.select("specialty"), "specialty", "left_semi")
    paths = spark.createDataFrame([(g.specialty, f"{path}/{i}") for i, g in enumerate(groups)], "specialty string, path string")
    registry = sizes.join(_aucs(together, "auc_shared"), "specialty").join(_aucs(alone, "auc_own"), "specialty").join(paths, "specialty") \
        .withColumn("use_own", F.col("auc_own") > F.col("auc_shared"))
    registry.select(*REPORT_COLUMNS, "path").coalesce(1).write.mode("overwrite").parquet(f"{path}/registry")
    return spark.read.parquet(f"{path}/registry")


def score_by_specialty(features: DataFrame, registry: DataFrame, shared: forest.RetentionModel) -> DataFrame:
    """Score profiles by their specialty's own model where that is the better one, else by the shared model."""
    spark: SparkSession = features.sparkSession
    better = registry.where("use_own").select("specialty", "path").collect()
    rest = features if not better else features.where(~F.coalesce(F.col("specialty").isin([r.specialty for r in better]), F.lit(False)))
    parts = [shared.score(rest).withColumn("own_model", F.lit(False))]
    for r in better:
        mine = features.where(F.col("specialty") == r.specialty)
        parts.append(forest.load_model(spark, r.path).score(mine).withColumn("own_model", F.lit(True)))
    return reduce(DataFrame.unionByName, parts).select(ID, "specialty", "p_retained", "predicted", "own_model")
