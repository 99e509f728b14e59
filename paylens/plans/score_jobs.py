"""Jobs over a scored holdout (``retention_scores``): exact metrics, curves and fairness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.models import metrics
from paylens.sources.tables import load_table


def _scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "retention_scores")


def roc_auc_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_auc_by_group(_scores(spark, base_dir))


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.average_precision(_scores(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.classification_report(_scores(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_curve(_scores(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.pr_curve(_scores(spark, base_dir))


def majority_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.majority_baseline(_scores(spark, base_dir))


def fairness_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.fairness_by_specialty(_scores(spark, base_dir))


def flag_low_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.flag_low_confidence(_scores(spark, base_dir))
