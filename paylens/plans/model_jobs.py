"""Jobs of the retention model: preparation, fit, scoring, explanations, segments and reports.

Profiles are built from the cleaned payments under ``base_dir``; fitted models
and cross-fitted scores are stored in the shared folder and reused by the
jobs that need them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.models import explain, forest, groups, prep, segments, transfer
from paylens.operators import competition
from paylens.plans.payment_jobs import hcp_features, stored_clean_payments
from paylens.session import cut_lineage, stored_once


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles, one copy for all jobs: fits and folds read them many times."""
    return stored_once(hcp_features(spark, base_dir), "model-profiles", f"{base_dir}/payments_raw.parquet")


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.stratified_split(_profiles(spark, base_dir))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.standardize_features(_profiles(spark, base_dir))


def one_hot_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.one_hot_specialty(_profiles(spark, base_dir))


def balanced_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.balanced_class_weights(_profiles(spark, base_dir))


def clustering_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.clustering_features(_profiles(spark, base_dir))


def explanation_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return prep.explanation_sample(_profiles(spark, base_dir))


def train_retention_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.train_retention_forest(_profiles(spark, base_dir), base_dir)


def score_hcps(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.score_hcps(_profiles(spark, base_dir), base_dir)


def retention_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.retention_model_evaluation(_profiles(spark, base_dir), base_dir)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.feature_importance(_profiles(spark, base_dir), base_dir)


def out_of_fold_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.out_of_fold_scores(_profiles(spark, base_dir), base_dir)


def fairness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.fairness_report(_profiles(spark, base_dir), base_dir)


def retention_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return forest.retention_model_report(_profiles(spark, base_dir), base_dir)


def specialty_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where a model of its own ranks a specialty's profiles better than the shared one."""
    return groups.fit_specialty_models(_profiles(spark, base_dir), base_dir).select(groups.REPORT_COLUMNS)


def forecast_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who of the professionals paid in 2023 will be paid again in 2024."""
    latest = hcp_features(spark, base_dir, 2023)
    return transfer.forecast_retention(_profiles(spark, base_dir), latest, base_dir)


def manufacturer_spend_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Professionals and spend that each manufacturer is expected to lose in 2024."""
    forecast = cut_lineage(forecast_retention(spark, base_dir))
    return competition.spend_at_risk(stored_clean_payments(spark, base_dir), forecast)


def validate_other_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the model fitted on one state ranks the profiles of the others."""
    states = transfer.profile_states(stored_clean_payments(spark, base_dir))
    return transfer.validate_other_states(_profiles(spark, base_dir), states, base_dir)


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = _profiles(spark, base_dir)
    model, _ = forest.holdout_model(profiles, base_dir)
    sample = profiles.join(prep.explanation_sample(profiles), prep.ID, "left_semi")
    path = forest.holdout_model_path(profiles, base_dir)
    return explain.shap_values(model, f"{path}/forest", sample)


def shap_mean_abs(spark: SparkSession, base_dir: str) -> DataFrame:
    return explain.shap_mean_abs(shap_values(spark, base_dir))


def engagement_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.engagement_segmentation(_profiles(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = _profiles(spark, base_dir)
    return segments.segment_summary(profiles, segments.engagement_segmentation(profiles))


def score_and_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profile with its retention probability and engagement segment."""
    profiles = _profiles(spark, base_dir)
    scored = forest.score_hcps(profiles, base_dir)
    seg = segments.engagement_segmentation(profiles)
    return scored.join(seg, prep.ID).select(prep.ID, "p_retained", "predicted", F.col("segment"))
