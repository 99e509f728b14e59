"""Concentration of value over professionals, payers and specialties.

The Lorenz curve over professionals is the only ordered computation over an
unbounded number of rows; it uses the range-partitioned running totals of
``paylens.operators.ordered`` instead of a single-partition window.  The other
rankings run over aggregates keyed by short code lists (specialties, natures)
or are top-k selections.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import hierarchy_leaf, normalize_name, parse_amount
from paylens.operators.ordered import fitted_row, running_totals
from paylens.schema import CMS, TOTAL_TYPE, PaymentColumns


def _amount(cols: PaymentColumns):
    return parse_amount(F.col(cols.amount).cast("string"))


def leaf_volume_value(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Per leaf specialty (valid amount, non-empty leaf): n, total and both ranks (ties share the lowest)."""
    df = raw.select(hierarchy_leaf(cols.specialty_raw).alias("specialty_leaf"), _amount(cols).alias("amount"))
    per = (df.where(F.col("amount").isNotNull() & F.col("specialty_leaf").isNotNull()
                    & (F.col("specialty_leaf") != ""))
           .groupBy("specialty_leaf")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast(TOTAL_TYPE).alias("total")))
    # one row per leaf of the specialty taxonomy: a global window over a small aggregate
    return per.select(
        "specialty_leaf", "n", "total",
        F.rank().over(Window.orderBy(F.desc("n"))).cast("int").alias("rank_volume"),
        F.rank().over(Window.orderBy(F.desc("total"))).cast("int").alias("rank_value"),
    )


def specialty_volume_value_ranks(raw: DataFrame, k: int = 10, cols: PaymentColumns = CMS) -> DataFrame:
    """The ``k`` leaf specialties with the largest value, with their volume and value ranks."""
    return leaf_volume_value(raw, cols).orderBy(F.desc("total"), F.asc("specialty_leaf")).limit(k)


def high_unit_value_specialties(raw: DataFrame, k: int = 5, cols: PaymentColumns = CMS) -> DataFrame:
    """Leaves whose value rank is better than their volume rank, best value rank first; first ``k``."""
    ranks = leaf_volume_value(raw, cols)
    return (ranks.where(F.col("rank_value") < F.col("rank_volume"))
            .orderBy("rank_value", "specialty_leaf").limit(k)
            .select("specialty_leaf", "rank_value", "rank_volume", "total"))


def entity_totals(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Sum of valid amounts per non-NULL id ('' is one id), 0 when it has none."""
    return (raw.where(F.col(cols.id).isNotNull())
            .groupBy(cols.id)
            .agg(F.coalesce(F.sum(_amount(cols)), F.lit(0)).cast(TOTAL_TYPE).alias("total")))


def hcp_lorenz_curve(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Concentration curve: ids by total descending (ties by id), cumulative value share and rank share."""
    totals = entity_totals(raw, cols)
    ranked = running_totals(totals, [F.desc("total"), F.asc(cols.id)], sums=["total"])
    st = fitted_row(ranked.agg(F.sum("total").alias("grand"), F.count(F.lit(1)).alias("n")))
    grand = float(st["grand"] or 0)
    cum = F.col("cum_total").cast("double") / F.lit(grand) if grand != 0 else F.lit(0.0)
    return ranked.select(cols.id, "total", F.col("rank").cast("long").alias("rank"),
                         cum.alias("cum_share"), (F.col("rank") / F.lit(st["n"])).alias("entity_share"))


def pareto_share(curve: DataFrame, threshold: float = 0.80) -> DataFrame:
    """Percent of ids whose cumulative share is at most ``threshold`` (the crossing id is not counted)."""
    return curve.agg(
        F.when(F.count(F.lit(1)) > 0,
               100.0 * F.count_if(F.col("cum_share") <= threshold) / F.count(F.lit(1))).alias("pct_entities"))


def top_fraction_share(curve: DataFrame, fraction: float = 0.10) -> DataFrame:
    """Percent of value held by the first ``floor(fraction * n)`` ids of the curve."""
    st = fitted_row(curve.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("grand")))
    k = int(Decimal(str(fraction)) * st["n"] // 1)  # exact: 0.1 is not a binary fraction
    grand = float(st["grand"] or 0)
    top = curve.agg(F.coalesce(F.sum(F.when(F.col("rank") <= k, F.col("total"))), F.lit(0)).alias("_top"))
    pct = 100.0 * F.col("_top").cast("double") / F.lit(grand) if (k > 0 and grand != 0) else F.lit(0.0)
    return top.select(F.lit(k).cast("long").alias("k"), pct.alias("pct_value"))


def manufacturer_market_share(raw: DataFrame, k: int = 10, cols: PaymentColumns = CMS) -> DataFrame:
    """Value and share (percent, half-even to 1 decimal) per normalised payer; the ``k`` largest."""
    per = (raw.select(normalize_name(cols.payer).alias("manufacturer"), _amount(cols).alias("amount"))
           .where(F.col("manufacturer").isNotNull())
           .groupBy("manufacturer")
           .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total")))
    # shares of the grand total over all names, taken before the top-k cut
    grand = F.sum("total").over(Window.partitionBy(F.lit(0)))
    shares = per.select("manufacturer", "total",
                        F.bround(100.0 * F.try_divide(F.col("total").cast("double"), grand.cast("double")), 1)
                        .alias("pct"))
    top = shares.orderBy(F.desc("total"), F.asc("manufacturer")).limit(k)
    # at most k rows
    w = Window.orderBy(F.desc("total"), F.asc("manufacturer"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_n_concentration(shares: DataFrame, ns=(5, 10)) -> DataFrame:
    """Sum of the already rounded shares of ranks 1..n, for each n (fewer ranks if fewer exist)."""
    sums = shares.agg(*[F.coalesce(F.sum(F.when(F.col("rank") <= n, F.col("pct"))), F.lit(0.0)).alias(f"_s{n}")
                        for n in ns])
    rows = F.array(*[F.struct(F.lit(int(n)).alias("n"), F.col(f"_s{n}").alias("share")) for n in ns])
    return sums.select(F.inline(rows))
