"""Year cohorts of professionals: retention, losses, exclusivity and churn rules.

Every operator groups cleaned payments by id once (partial aggregation keeps
a hot id cheap) and never materialises a cohort as a driver-side set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import parse_date
from paylens.schema import CMS, TOTAL_TYPE, PaymentColumns


def year_cohort(payments: DataFrame, year: int = 2022, cols: PaymentColumns = CMS) -> DataFrame:
    """Distinct ids with at least one row in ``year``, compared as exact text."""
    return (payments.where((F.col(cols.year) == year) & F.col(cols.id).isNotNull())
            .select(cols.id).distinct())


def _presence(payments: DataFrame, y0: int, y1: int, cols: PaymentColumns, extra=()) -> DataFrame:
    yr = F.col(cols.year)
    return (payments.where(yr.isin(y0, y1) & F.col(cols.id).isNotNull())
            .groupBy(cols.id)
            .agg(F.max(yr == y0).alias("_in0"), F.max(yr == y1).alias("_in1"), *extra))


def cohort_retention(payments: DataFrame, y0: int = 2022, y1: int = 2023,
                     cols: PaymentColumns = CMS) -> DataFrame:
    """Cohort sizes of both years, retained, lost and new ids, and the retention rate."""
    p = _presence(payments, y0, y1, cols)
    a, b = F.col("_in0"), F.col("_in1")
    return p.agg(
        F.count_if(a).alias("cohort_size"),
        F.count_if(b).alias("next_size"),
        F.count_if(a & b).alias("retained"),
        F.count_if(a & ~b).alias("lost"),
        F.count_if(~a & b).alias("new"),
        F.coalesce(F.try_divide(F.count_if(a & b).cast("double"), F.count_if(a).cast("double")),
                   F.lit(0.0)).alias("retention_rate"),
    )


def lost_hcps(payments: DataFrame, y0: int = 2022, y1: int = 2023,
              cols: PaymentColumns = CMS) -> DataFrame:
    """Ids paid in ``y0`` but not in ``y1``, with their year-``y0`` payment count and total."""
    in0 = F.col(cols.year) == y0
    p = _presence(payments, y0, y1, cols, extra=[
        F.count_if(in0).alias("n_payments"),
        F.coalesce(F.sum(F.when(in0, F.col(cols.amount))), F.lit(0)).cast(TOTAL_TYPE).alias("total_amount"),
    ])
    return p.where(F.col("_in0") & ~F.col("_in1")).select(cols.id, "n_payments", "total_amount")


def exclusivity_retention(payments: DataFrame, y0: int = 2022, y1: int = 2023,
                          cols: PaymentColumns = CMS) -> DataFrame:
    """Retention of ids paid by exactly one payer in ``y0`` ('single') against all others ('multiple')."""
    in0 = F.col(cols.year) == y0
    p = _presence(payments, y0, y1, cols, extra=[
        F.size(F.collect_set(F.when(in0, F.col(cols.payer)))).alias("_n_payers"),
    ]).where(F.col("_in0"))
    grouped = p.groupBy(F.when(F.col("_n_payers") == 1, "single").otherwise("multiple").alias("group")).agg(
        F.count(F.lit(1)).alias("n_hcps"),
        F.count_if(F.col("_in1")).alias("n_retained"),
    )
    # at most two rows: a window over the whole (tiny) aggregate is fine
    cohort = F.sum("n_hcps").over(Window.partitionBy(F.lit(0)))
    return grouped.select(
        "group", "n_hcps",
        F.bround(100.0 * F.col("n_hcps") / cohort, 1).alias("pct_of_cohort"),
        "n_retained",
        (F.col("n_retained") / F.col("n_hcps")).alias("retention_rate"),
    )


def spend_drop_churn(payments: DataFrame, y0: int = 2022, y1: int = 2023, threshold: float = 0.5,
                     cols: PaymentColumns = CMS) -> DataFrame:
    """Year-``y0`` ids whose spend falls below ``threshold`` times its level in ``y1``."""
    yr, amt = F.col(cols.year), F.col(cols.amount)
    p = _presence(payments, y0, y1, cols, extra=[
        F.coalesce(F.sum(F.when(yr == y0, amt)), F.lit(0)).cast(TOTAL_TYPE).alias("spend_n"),
        F.coalesce(F.sum(F.when(yr == y1, amt)), F.lit(0)).cast(TOTAL_TYPE).alias("spend_n1"),
    ]).where(F.col("_in0"))
    s0, s1 = F.col("spend_n"), F.col("spend_n1")
    return p.select(
        cols.id, "spend_n", "spend_n1",
        F.when(s0 != 0, 100.0 * (s1.cast("double") / s0.cast("double") - 1.0)).alias("change_pct"),
        ((s0 > 0) & (s1 < F.lit(threshold) * s0)).alias("at_risk"),
    )


def inactivity_churn(payments: DataFrame, months: int = 6, end: str = "2023-12-31",
                     cols: PaymentColumns = CMS) -> DataFrame:
    """Flag ids lost after ``months`` consecutive months without a payment.

    Each distinct payment date of an id is followed by the next date, or by
    the end of observation after the last one.  The id churned if some gap
    reaches the date plus ``months`` calendar months; ``churn_date`` is that
    point for the earliest such date.  The window runs over distinct dates,
    so a hot id holds at most one row per calendar day.
    """
    d = parse_date(cols.date)
    dates = (payments.where(F.col(cols.id).isNotNull())
             .select(cols.id, d.alias("_d")).where(F.col("_d").isNotNull()).distinct())
    w = Window.partitionBy(cols.id).orderBy("_d")
    nxt = F.coalesce(F.lead("_d").over(w), F.to_date(F.lit(end)))
    gaps = dates.withColumn("_due", F.add_months("_d", months)).withColumn("_next", nxt)
    per_id = gaps.groupBy(cols.id).agg(
        F.min("_d").alias("first_payment"),
        F.max("_d").alias("last_payment"),
        F.min(F.when(F.col("_next") >= F.col("_due"), F.col("_d"))).alias("_churn_from"),
    )
    return per_id.select(
        cols.id, "first_payment", "last_payment",
        F.col("_churn_from").isNotNull().alias("churned"),
        F.add_months("_churn_from", months).alias("churn_date"),
    )


def engagement_survival(payments: DataFrame, months: int = 6, end: str = "2023-12-31",
                        cols: PaymentColumns = CMS) -> DataFrame:
    """Per specialty, the share of professionals still engaged so many months after their first payment.

    The Kaplan-Meier estimate: a professional lost by ``inactivity_churn`` counts
    as lost in the month of ``churn_date``; all others count as at risk until
    ``end`` and then leave without being lost.  A professional belongs to the
    specialty of most of their rows (the smallest on a tie).  Every month from 0
    to the longest time in a specialty has a row.

    Both windows run over one row per specialty and month.
    """
    last_day = F.to_date(F.lit(end))
    seen = payments.where((parse_date(cols.date) <= last_day) & F.col(cols.id).isNotNull())
    specialty = seen.groupBy(cols.id).agg(F.mode(cols.specialty, deterministic=True).alias("specialty"))
    until = F.coalesce("churn_date", last_day)
    time = 12 * (F.year(until) - F.year("first_payment")) + F.month(until) - F.month("first_payment")
    ended = (inactivity_churn(seen, months, end, cols).join(specialty, cols.id)
             .groupBy("specialty", time.alias("month"))
             .agg(F.count("*").alias("_ended"), F.count_if("churned").alias("_lost")))
    every_month = ended.groupBy("specialty").agg(F.max("month").alias("_longest")) \
        .select("specialty", F.explode(F.sequence(F.lit(0), "_longest")).alias("month"))
    by_month = Window.partitionBy("specialty").orderBy("month")
    onwards = by_month.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = every_month.join(ended, ["specialty", "month"], "left").select(
        "specialty", "month", F.sum("_ended").over(onwards).alias("n_at_risk"), F.coalesce("_lost", F.lit(0)).alias("n_lost"))
    return at_risk.withColumn("survival", F.product(1 - F.col("n_lost") / F.col("n_at_risk")).over(by_month))
