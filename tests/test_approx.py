"""Approximate quantiles and distinct counts against exact brute-force answers on the sf0.01 tables."""

import numpy as np
from pyspark.sql import functions as F

from paylens.functions import parse_amount
from paylens.plans import payment_jobs as J


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.p: r.value for r in J.approx_amount_quantiles(spark, sf001).collect()}
    raw = J.read_payments_raw(spark, sf001)
    amounts = np.sort(np.array([float(r.a) for r in raw.select(parse_amount("total_amount_of_payment_usdollars")
                                                               .alias("a")).where("a IS NOT NULL").collect()]))
    n = len(amounts)
    for p, v in got.items():
        lo, hi = np.searchsorted(amounts, v, "left"), np.searchsorted(amounts, v, "right")
        assert v in set(amounts)
        assert lo <= (p + 0.001) * n and hi >= (p - 0.001) * n


def test_approx_distinct_within_five_percent(spark, sf001):
    approx = {(r.program_year, r.nature): r.approx_hcps for r in J.approx_distinct_hcps(spark, sf001).collect()}
    exact = {(r.program_year, r.nature): r.n for r in J.clean_payments(spark, sf001)
             .where("program_year IS NOT NULL AND nature_of_payment_or_transfer_of_value IS NOT NULL")
             .groupBy("program_year", F.col("nature_of_payment_or_transfer_of_value").alias("nature"))
             .agg(F.count_distinct("covered_recipient_profile_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    within = [abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact]
    assert sum(within) >= 0.95 * len(within)
