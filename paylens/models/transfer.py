"""The retention model beyond the profiles it was fitted on: the next year and other states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.models import forest, metrics
from paylens.models.prep import ID, class_counts
from paylens.schema import CMS, LABEL, PaymentColumns


def forecast_retention(fitted_on: DataFrame, latest: DataFrame, source: str, min_auc: float = 0.70,
                       settings: forest.ForestSettings = forest.ForestSettings()) -> DataFrame:
    """Probability that each of the ``latest`` profiles is paid again in the year after.

    The model is the one fitted on the earlier profiles ``fitted_on``; the
    label of ``latest`` is not read.  ``low_confidence`` tells whether that
    model ranks the profile's specialty worse than ``min_auc`` (NULL if the
    specialty is not in the fairness report).
    """
    model, _ = forest.holdout_model(fitted_on, source, settings)
    # scoring scales the features in place; these are reported as they were
    given = latest.select(*[c for c in latest.columns if c != LABEL], F.col("n_payments").alias("_n"), F.col("total_amount").alias("_total"))
    scored = model.score(given).select(ID, F.col("_n").alias("n_payments"), F.col("_total").alias("total_amount"), "specialty", "p_retained", "predicted")
    report = forest.fairness_report(fitted_on, source, settings=settings)
    # the report has one row for each of the few largest specialties
    weak = F.broadcast(report.select("specialty", (F.col("auc") < min_auc).alias("low_confidence")))
    return scored.join(weak, "specialty", "left").select(
        ID, "n_payments", "total_amount", "specialty", "p_retained", "predicted", "low_confidence")


def profile_states(payments: DataFrame, year: int = 2022, cols: PaymentColumns = CMS) -> DataFrame:
    """Each id's state in a year: the smallest upper-cased one; ids without any are absent."""
    return payments.where((F.col(cols.year) == year) & F.col(cols.state).isNotNull()).groupBy(F.col(cols.id).alias(ID)).agg(F.min(F.upper(cols.state)).alias("state"))


def validate_other_states(features: DataFrame, states: DataFrame, source: str, home: str = "WV",
                          settings: forest.ForestSettings = forest.ForestSettings()) -> DataFrame:
    """How well the model of one state ranks the profiles of every state.

    Scaling, specialty levels and trees are fitted on the training part of
    ``home`` alone.  Other states are judged on all their profiles, ``home`` on
    those held out.  ``auc`` is NULL where only one class occurs, and everywhere
    if ``home`` has only one.
    """
    rows = features.drop("state").join(states, ID)
    sizes = rows.groupBy("state").agg(F.count("*").alias("n_profiles"), F.avg(F.col(LABEL).cast("double")).alias("retention_rate"))
    own = rows.where(F.col("state") == home)
    if len(class_counts(own)) < 2:
        return sizes.withColumn("auc", F.lit(None).cast("double"))
    model, split = forest.holdout_model(own, f"{source}|{home}", settings)
    unseen = rows.join(split.where("split = 'train'").select(ID), ID, "left_anti")
    scored = model.score(unseen).select("state", F.col(LABEL).alias("label"), F.col("p_retained").alias("score"))
    auc = metrics.roc_auc_by_group(scored, by="state", dedupe=False, with_all=False).select(F.col("group").alias("state"), "auc")
    return sizes.join(auc, "state", "left")
