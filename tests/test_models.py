"""Laws of the retention model steps on made-up profiles with a planted retention signal."""

import math
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from paylens.models import explain, forest, prep
from paylens.schema import FEATURES_SCHEMA

SMALL = forest.ForestSettings(num_trees=12, max_depth=5, min_instances_per_node=5, seed=0)


@pytest.fixture(scope="module")
def profiles(spark):
    rng = np.random.default_rng(3)
    n = 420
    n_pay = rng.integers(1, 60, n)
    n_man = np.minimum(n_pay, rng.integers(1, 12, n))
    total = np.round(n_pay * rng.lognormal(3, 1, n), 2)
    p = 1 / (1 + np.exp(-(0.08 * n_pay + 0.2 * n_man - 2.5)))
    retained = (rng.random(n) < p).astype(int)
    spec = rng.choice(["Medical Doctors", "Allied Practitioners", "Dental Care Providers", "Rare One"], n,
                      p=[0.5, 0.35, 0.13, 0.02])
    shares = rng.dirichlet(np.ones(6), n)
    pdf = pd.DataFrame({
        "covered_recipient_profile_id": [f"{10000 + i}" for i in range(n)],
        "n_payments": n_pay.astype("int64"), "total_amount": total, "mean_amount": total / n_pay,
        "median_amount": np.where(rng.random(n) < 0.02, np.nan, total / n_pay * 0.8),
        "n_manufacturers": n_man.astype("int64"), "n_natures": rng.integers(1, 5, n).astype("int64"),
        "specialty": spec, "state": "WV",
        "share_food": shares[:, 0], "share_travel": shares[:, 1], "share_consulting": shares[:, 2],
        "share_speaker": shares[:, 3], "share_education": shares[:, 4], "retenu": retained.astype("int32"),
    })
    pdf["median_amount"] = pdf["median_amount"].astype(object).where(pdf["median_amount"].notna(), None)
    return spark.createDataFrame(pdf, FEATURES_SCHEMA).cache()


def test_stratified_split_laws(profiles):
    a = profiles.groupBy("retenu").count().collect()
    split = prep.stratified_split(profiles).cache()
    n = profiles.count()
    test = split.where("split = 'test'")
    assert test.count() == math.ceil(0.25 * n)
    for r in a:
        k = test.where(F.col("retenu") == r["retenu"]).count()
        assert abs(k - 0.25 * r["count"]) < 1
    again = prep.stratified_split(profiles)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))
    assert split.select("covered_recipient_profile_id").distinct().count() == n


def test_folds_are_balanced_and_complete(profiles):
    folds = prep.stratified_folds(profiles, 5).cache()
    assert folds.count() == profiles.count()
    per = folds.groupBy("retenu", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in per if r["retenu"] == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_weights_and_levels(profiles):
    w = prep.balanced_class_weights(profiles).groupBy("retenu").agg(F.sum("weight").alias("s")).collect()
    n = profiles.count()
    assert all(r["s"] == pytest.approx(n / 2) for r in w)
    fit = profiles.where(F.col("specialty") != "Dental Care Providers")
    lv = {r.specialty: r.level for r in prep.one_hot_specialty(profiles, fit_rows=fit).distinct().collect()}
    assert lv["Medical Doctors"] == "Medical Doctors" and lv["Rare One"] == "infrequent"
    assert lv["Dental Care Providers"] is None


def test_standardized_features_are_centred(profiles):
    z = prep.standardize_features(profiles)
    stats = z.agg(*[F.avg(c).alias(c) for c in z.columns[1:]]).first()
    assert all(abs(v) < 1e-9 for v in stats)


def test_forest_quality_importances_and_shap(spark, profiles):
    source = f"test-{uuid.uuid4().hex}"
    res = forest.train_retention_forest(profiles, source, SMALL).first()
    assert res.n_train + res.n_test == profiles.count() and res.test_auc > 0.6
    imp = forest.feature_importance(profiles, source, k=100, settings=SMALL).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0) and all(r.importance >= 0 for r in imp)
    model, _ = forest.holdout_model(profiles, source, SMALL)
    path = forest.holdout_model_path(profiles, source, SMALL)
    sample = profiles.join(prep.explanation_sample(profiles, n=40), "covered_recipient_profile_id", "left_semi")
    values = explain.shap_values(model, f"{path}/forest", sample)
    sums = values.groupBy("covered_recipient_profile_id").agg((F.sum("value") + F.first("base_value")).alias("f"))
    scored = model.score(sample).select("covered_recipient_profile_id", "p_retained")
    check = sums.join(scored, "covered_recipient_profile_id").collect()
    assert len(check) == 40
    assert all(abs(r.f - r.p_retained) < 1e-6 for r in check)


def test_shap_matches_brute_force_on_a_tiny_forest(spark, profiles):
    source = f"test-{uuid.uuid4().hex}"
    tiny = forest.ForestSettings(num_trees=2, max_depth=3, min_instances_per_node=5, seed=1)
    model, _ = forest.holdout_model(profiles, source, tiny)
    trees = explain.forest_arrays(model, f"{forest.holdout_model_path(profiles, source, tiny)}/forest")
    x = np.stack([r[0] for r in model.assemble(profiles.limit(5)).select(vector_to_array("features_vec")).collect()])
    phi, base = explain.forest_shap(x, trees)

    def cond(tree, row, subset, j=0):
        left, right, feat, thr, cover, value = tree
        if left[j] < 0:
            return value[j]
        if feat[j] in subset:
            return cond(tree, row, subset, left[j] if row[feat[j]] <= thr[j] else right[j])
        return (cover[left[j]] * cond(tree, row, subset, left[j]) +
                cover[right[j]] * cond(tree, row, subset, right[j])) / cover[j]

    used = sorted({int(t[2][i]) for t in trees for i in range(len(t[0])) if t[0][i] >= 0})
    from itertools import combinations

    for r in range(len(x)):
        for i in used:
            others = [k for k in used if k != i]
            exp = 0.0
            for size in range(len(others) + 1):
                for s in combinations(others, size):
                    w = math.factorial(size) * math.factorial(len(used) - size - 1) / math.factorial(len(used))
                    exp += w * np.mean([cond(t, x[r], set(s) | {i}) - cond(t, x[r], set(s)) for t in trees])
            assert phi[r, i] == pytest.approx(exp, abs=1e-9)
