"""One engagement profile per professional paid in year N, labelled by year N+1.

Features use year-N rows only, so the label never leaks into them: changing
year-N+1 rows changes ``retenu`` and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.ordered import exact_median
from paylens.schema import CMS, LABEL, SHARE_NATURES, PaymentColumns
from paylens.sources.tables import write_table


def year_ids(payments: DataFrame, year: int, cols: PaymentColumns = CMS) -> DataFrame:
    """Distinct non-NULL ids with at least one row in ``year`` (one column, never collected)."""
    return (payments.where((F.col(cols.year) == year) & F.col(cols.id).isNotNull())
            .select(cols.id).distinct())


def build_hcp_features(payments: DataFrame, year_n: int = 2022, year_n1: int = 2023,
                       cols: PaymentColumns = CMS) -> DataFrame:
    """Profile every id paid in ``year_n`` from cleaned payments; label it by ``year_n1``.

    Columns: id, n_payments (rows, NULL amounts included), total_amount (0
    when every amount is NULL), mean_amount and median_amount (over non-NULL
    amounts), n_manufacturers and n_natures (distinct non-NULL values),
    specialty (most frequent, smallest on a tie, 'Unknown' if none), state
    (smallest non-NULL), five value shares by nature (0 when absent or when
    the total is 0) and ``retenu`` (1 if the id has a row in ``year_n1``).

    Plan: one aggregate keyed by id with partial aggregation (sums are
    decimal, so totals do not depend on partition order), the distributed
    exact median, and a left join to the next-year cohort.  All three sides
    are hash-partitioned on the id, so the joins add no further exchange of
    payment rows.
    """
    rows = payments.where(F.col(cols.year) == year_n)
    amt = F.col(cols.amount)
    total = F.coalesce(F.sum(amt), F.lit(0)).cast("double")
    shares = [
        F.coalesce(F.try_divide(F.sum(F.when(F.col(cols.nature) == label, amt)).cast("double"), total),
                   F.lit(0.0)).alias(name)
        for name, label in SHARE_NATURES
    ]
    base = rows.groupBy(cols.id).agg(
        F.count(F.lit(1)).alias("n_payments"),
        total.alias("total_amount"),
        F.try_divide(F.sum(amt).cast("double"), F.count(amt).cast("double")).alias("mean_amount"),
        F.size(F.collect_set(cols.payer)).cast("long").alias("n_manufacturers"),
        F.size(F.collect_set(cols.nature)).cast("long").alias("n_natures"),
        F.coalesce(F.mode(cols.specialty, deterministic=True), F.lit("Unknown")).alias("specialty"),
        F.min(cols.state).alias("state"),
        *shares,
    )
    median = exact_median(rows, cols.amount, by=[cols.id], name="median_amount")
    nxt = year_ids(payments, year_n1, cols).withColumn("_next", F.lit(1))
    out = base.join(median, on=cols.id, how="left").join(nxt, on=cols.id, how="left")
    return out.select(
        cols.id, "n_payments", "total_amount", "mean_amount", "median_amount",
        "n_manufacturers", "n_natures", "specialty", "state",
        *[name for name, _ in SHARE_NATURES],
        F.coalesce(F.col("_next"), F.lit(0)).cast("int").alias(LABEL),
    )


def refresh_hcp_features(payments: DataFrame, path: str, year_n: int = 2022, year_n1: int = 2023,
                         cols: PaymentColumns = CMS) -> DataFrame:
    """Build the profiles, replace the table at ``path`` and return the stored table."""
    write_table(build_hcp_features(payments, year_n, year_n1, cols), path)
    return payments.sparkSession.read.parquet(path)


def retention_by_specialty(features: DataFrame) -> DataFrame:
    """Per profile specialty: profiles, retained profiles and retention rate."""
    return features.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        F.sum(LABEL).cast("long").alias("n_retained"),
        (F.sum(LABEL) / F.count(F.lit(1))).alias("retention_rate"),
    )


def dashboard_kpis(features: DataFrame) -> DataFrame:
    """Headline figures: profiles, retention rate, year-N spend, mean payments per profile."""
    return features.agg(
        F.count(F.lit(1)).alias("n_hcps"),
        F.avg(F.col(LABEL).cast("double")).alias("retention_rate"),
        F.sum("total_amount").alias("total_spend"),
        F.avg(F.col("n_payments").cast("double")).alias("mean_payments"),
    )
