"""How manufacturers keep, lose and win professionals, and which ones they share.

Everything starts from the distinct (manufacturer, professional) pairs, so
repeated payments, amounts and a professional with very many payments cost one
row per manufacturer at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import normalize_name, parse_year
from paylens.schema import CMS, TOTAL_TYPE, PaymentColumns


def manufacturer_loyalty(raw: DataFrame, y0: int = 2022, y1: int = 2023, cols: PaymentColumns = CMS) -> DataFrame:
    """What becomes of each manufacturer's professionals of ``y0`` in ``y1``.

    ``kept``: paid by it again; ``moved``: paid by others only; ``lost``: paid
    by nobody; ``gained``: paid by it in ``y1`` but not in ``y0``.  Rows
    without a payer name or an id do not count.
    """
    year = parse_year(cols.year)
    rows = raw.select(normalize_name(cols.payer).alias("manufacturer"), F.col(cols.id).alias("id"), year.alias("year")) \
        .where(F.col("year").isin(y0, y1) & (F.length("manufacturer") > 0) & (F.length("id") > 0))
    pairs = rows.groupBy("manufacturer", "id").agg(F.max(F.col("year") == y0).alias("before"), F.max(F.col("year") == y1).alias("after"))
    # a professional has one row per manufacturer here
    active = pairs.withColumn("active", F.max("after").over(Window.partitionBy("id")))
    before, after = F.col("before"), F.col("after")
    counts = active.groupBy("manufacturer").agg(
        F.count_if(before).alias("n_hcps"), F.count_if(before & after).alias("kept"),
        F.count_if(before & ~after & F.col("active")).alias("moved"), F.count_if(before & ~F.col("active")).alias("lost"),
        F.count_if(~before & after).alias("gained"))
    return counts.withColumn("loyalty_rate", F.coalesce(F.try_divide(F.col("kept").cast("double"), F.col("n_hcps").cast("double")), F.lit(0.0)))


def spend_at_risk(payments: DataFrame, forecast: DataFrame, year: int = 2023, cols: PaymentColumns = CMS) -> DataFrame:
    """Professionals and spend that each manufacturer is expected to lose after ``year``.

    ``payments`` are cleaned; ``forecast`` has ``p_retained`` and
    ``low_confidence`` for every id paid in ``year``.  An id counts as lost when
    nobody pays it any more.
    """
    amount = F.coalesce(F.sum(cols.amount), F.lit(0)).cast(TOTAL_TYPE)
    pairs = payments.where((F.col(cols.year) == year) & (F.length(cols.payer) > 0)) \
        .groupBy(F.col(cols.payer).alias("manufacturer"), cols.id).agg(amount.alias("amount"))
    leaving = F.lit(1.0) - F.col("p_retained")
    return pairs.join(forecast.select(cols.id, "p_retained", "low_confidence"), cols.id).groupBy("manufacturer").agg(
        F.count("*").alias("n_hcps"), F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"), F.sum(leaving).alias("expected_lost"),
        F.sum(F.col("amount").cast("double") * leaving).alias("spend_at_risk"),
        F.count_if(F.coalesce("low_confidence", F.lit(False))).alias("n_low_confidence"))


def competitor_overlap(raw: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """Pairs of manufacturers that paid the same professionals, with the size of what they share.

    One row per pair with at least one professional in common, the smaller name
    first; ``overlap`` is the shared part of all professionals of the two.  Rows
    without a payer name or an id do not count, and neither does how often or
    when somebody was paid.

    The join on the id sees each (manufacturer, professional) once, and its
    pairs are counted before they are shuffled, so what moves is bounded by the
    pairs of manufacturers and not by the professionals.
    """
    paid = raw.select(normalize_name(cols.payer).alias("manufacturer"), F.col(cols.id).alias("id")) \
        .where((F.length("manufacturer") > 0) & (F.length("id") > 0)).distinct()
    reach = paid.groupBy("manufacturer").agg(F.count("*").alias("n"))
    shared = paid.withColumnRenamed("manufacturer", "manufacturer_a").join(paid.withColumnRenamed("manufacturer", "manufacturer_b"), "id") \
        .where("manufacturer_a < manufacturer_b").groupBy("manufacturer_a", "manufacturer_b").agg(F.count("*").alias("n_shared"))
    for side in ("a", "b"):
        shared = shared.join(reach.toDF(f"manufacturer_{side}", f"n_{side}"), f"manufacturer_{side}")
    return shared.select("manufacturer_a", "manufacturer_b", "n_shared", "n_a", "n_b",
                         (F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))).alias("overlap"))
