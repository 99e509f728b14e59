"""Hand-computed statistics and metrics on tiny made-up inputs."""

import pytest

from paylens.models import metrics
from paylens.operators import concentration, describe
from paylens.schema import RAW_SCHEMA


def _raw(spark, amounts, ids=None):
    ids = ids or [str(i) for i in range(len(amounts))]
    rows = [(i, "T", "WV", "A|B", "P", a, "Gift", "2022", "01/01/2022") for i, a in zip(ids, amounts)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_describe_and_skew(spark):
    raw = _raw(spark, ["1", "2", "3", "10"])
    d = describe.amount_describe(raw).first()
    assert d.p50 == 2.5 and d.std == pytest.approx(4.082483, abs=1e-6)
    assert describe.amount_skewness(raw).first().skew == pytest.approx(1.763633, abs=1e-6)
    cap = [r for r in describe.clipped_histogram(raw, "amount").collect()]
    assert cap[-1].upper == pytest.approx(9.79) and sum(r.n for r in cap) == 4


def test_skew_is_null_for_constant_values(spark):
    assert describe.amount_skewness(_raw(spark, ["5", "5", "5"])).first().skew is None


def test_scores(spark):
    rows = [("a", 1, 0.9), ("b", 0, 0.8), ("c", 1, 0.8), ("d", 1, 0.4), ("e", 0, 0.3), ("f", 0, 0.1)]
    df = spark.createDataFrame([(i, y, s, "X") for i, y, s in rows], "profile_id string, label int, score double, specialty string")
    auc = {r.group: r.auc for r in metrics.roc_auc_by_group(df).collect()}
    assert auc["ALL"] == pytest.approx(0.833333, abs=1e-6) and auc["X"] == pytest.approx(0.833333, abs=1e-6)
    assert metrics.average_precision(df).first().average_precision == pytest.approx(0.805556, abs=1e-6)
    curve = metrics.roc_curve(df).orderBy("fpr", "tpr").collect()
    assert (curve[0].fpr, curve[0].tpr) == (0.0, 0.0) and (curve[-1].fpr, curve[-1].tpr) == (1.0, 1.0)
    rep = {r.row: r for r in metrics.classification_report(df).collect()}
    assert rep["accuracy"].f1 == pytest.approx(4 / 6) and rep["cm_1_1"].support == 2


def test_lorenz_pareto_and_top_share(spark):
    raw = _raw(spark, ["50", "25", "15", "10"], ids=["a", "b", "c", "d"])
    curve = concentration.hcp_lorenz_curve(raw)
    shares = [r.cum_share for r in curve.orderBy("rank").collect()]
    assert shares == pytest.approx([0.5, 0.75, 0.9, 1.0])
    assert concentration.pareto_share(curve).first().pct_entities == 50.0
    top = concentration.top_fraction_share(curve).first()
    assert (top.k, top.pct_value) == (0, 0.0)


def test_approximate_describe_is_close(spark):
    raw = _raw(spark, [str(v) for v in range(1, 1001)])
    exact = describe.amount_describe(raw).first()
    approx = describe.amount_describe(raw, approx=True).first()
    assert abs(approx.p50 - exact.p50) <= 1.0 and abs(approx.p75 - exact.p75) <= 1.0
    bins = describe.clipped_histogram(raw, "amount", approx=True).collect()
    assert sum(r.n for r in bins) == 1000
