"""Distributed order statistics against NumPy and pandas on data with a hot group."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from paylens.operators.ordered import exact_quantiles, running_totals, value_bucket


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(7)
    groups = np.where(rng.random(4000) < 0.4, "hot", rng.choice(["a", "b", "c", "d"], 4000))
    v = np.round(rng.lognormal(3, 2, 4000) * rng.choice([-1, 1], 4000, p=[0.1, 0.9]), 2)
    v[::37] = 0.0
    v[::41] = 12.5
    pdf = pd.DataFrame({"g": groups, "v": v})
    pdf.loc[5, "v"] = None
    one = pd.DataFrame({"g": ["single"], "v": [3.25]})
    return spark.createDataFrame(pd.concat([pdf, one], ignore_index=True)), pd.concat([pdf, one])


def test_grouped_quantiles_match_numpy(values):
    df, pdf = values
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, "v", probs, by=["g"]).collect()}
    for g, part in pdf.dropna().groupby("g"):
        for p in probs:
            assert got[(g, p)] == pytest.approx(np.percentile(part["v"], 100 * p), rel=1e-12, abs=1e-9)


def test_global_quantiles_match_numpy(values):
    df, pdf = values
    got = {r.p: r.value for r in exact_quantiles(df, "v", [0.5, 0.99]).collect()}
    assert got[0.5] == pytest.approx(np.percentile(pdf["v"].dropna(), 50))
    assert got[0.99] == pytest.approx(np.percentile(pdf["v"].dropna(), 99))


def test_value_bucket_is_monotone(spark):
    xs = sorted({0.0, -0.0, 1.0, 2.0, 4.0, 8.0, 7.999999999, 1e-300, -1e-300, 3.5, -3.5, 1e300, -1e300, 0.1, 0.3})
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    codes = [r.b for r in df.orderBy("x").select(value_bucket(F.col("x")).alias("b")).collect()]
    assert codes == sorted(codes)


def test_running_totals_match_pandas(values):
    df, pdf = values
    ranked = running_totals(df.where(F.col("v").isNotNull() & ~F.isnan("v")).withColumn("id", F.monotonically_increasing_id()),
                            [F.desc("v"), F.asc("id")], sums=["v"], by=["g"], partitions=5).toPandas()
    for g, part in ranked.groupby("g"):
        part = part.sort_values(["v", "id"], ascending=[False, True])
        assert list(part["rank"]) == list(range(1, len(part) + 1))
        assert np.allclose(part["cum_v"], part["v"].cumsum())


def test_results_do_not_depend_on_partitioning(values):
    df, _ = values
    a = sorted(tuple(r) for r in exact_quantiles(df.repartition(1), "v", [0.5], by=["g"]).collect())
    b = sorted(tuple(r) for r in exact_quantiles(df.repartition(13, "v"), "v", [0.5], by=["g"]).collect())
    assert a == b
