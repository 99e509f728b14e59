"""Models for other years, other states and single specialties, on made-up profiles with a planted signal."""

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.models import forest, groups, transfer
from paylens.schema import FEATURES_SCHEMA

SMALL = forest.ForestSettings(num_trees=10, max_depth=5, seed=0)


def make_profiles(spark, n, seed, states=("WV",), flip=(), random_labels=False):
    """Profiles whose retention follows their payments; against them in the specialties in ``flip``."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        payments, specialty = int(rng.integers(1, 60)), str(rng.choice(["Eye", "Dental", ""], p=[0.5, 0.4, 0.1]))
        up = rng.random() < 1 / (1 + np.exp(-0.15 * (payments - 30)))
        label = int(rng.random() < 0.5) if random_labels else int(up != (specialty in flip))
        rows.append((f"{seed}-{i:04d}", payments, payments * 10.0, 10.0, 9.0, 1 + payments % 7, 2, specialty, str(rng.choice(states)), 1.0, 0.0, 0.0, 0.0, 0.0, label))
    return spark.createDataFrame(rows, FEATURES_SCHEMA).cache()


def source():
    return uuid.uuid4().hex


def test_forecast_reads_no_label_of_the_new_year(spark):
    old, new = make_profiles(spark, 400, 1), make_profiles(spark, 300, 2)
    name = source()
    got = transfer.forecast_retention(old, new, name, settings=SMALL).cache()
    again = transfer.forecast_retention(old, new.withColumn("retenu", 1 - F.col("retenu")), name, settings=SMALL)
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect())) and got.count() == 300
    busy = got.groupBy((F.col("n_payments") > 30).alias("busy")).agg(F.avg("p_retained").alias("p")).collect()
    assert {r.busy: r.p for r in busy}[True] > {r.busy: r.p for r in busy}[False] + 0.2
    assert got.select("covered_recipient_profile_id", "n_payments", "total_amount").exceptAll(new.select("covered_recipient_profile_id", "n_payments", "total_amount")).isEmpty()
    assert got.where("predicted != cast(p_retained >= 0.5 as int)").isEmpty()
    flags = {r.specialty: r.low_confidence for r in got.select("specialty", "low_confidence").distinct().collect()}
    assert flags["Eye"] is False and flags["Dental"] is False and flags[""] is None


def test_other_states_do_not_influence_the_model(spark):
    profiles = make_profiles(spark, 900, 3, states=("WV", "OH", "PA"))
    states = profiles.select("covered_recipient_profile_id", "state")
    got = {r.state: r for r in transfer.validate_other_states(profiles, states, source(), settings=SMALL).collect()}
    assert sum(r.n_profiles for r in got.values()) == 900 and all(r.auc > 0.7 for r in got.values())
    # other states' labels are turned around: their areas mirror, the home state's stays
    turned = profiles.withColumn("retenu", F.when(F.col("state") == "WV", F.col("retenu")).otherwise(1 - F.col("retenu")))
    other = {r.state: r for r in transfer.validate_other_states(turned, states, source(), settings=SMALL).collect()}
    assert other["WV"].auc == got["WV"].auc
    assert all(other[s].auc == pytest.approx(1 - got[s].auc) for s in ("OH", "PA"))
    lone = transfer.validate_other_states(profiles.where("state != 'WV'"), states, source(), settings=SMALL)
    assert [r.auc for r in lone.collect()] == [None, None]


def test_states_are_the_smallest_in_capitals(spark):
    rows = [("1", "wv", 2022), ("1", "ZZ", 2022), ("1", "AA", 2023), ("2", None, 2022), ("3", "Oh", 2022)]
    got = transfer.profile_states(spark.createDataFrame(rows, "covered_recipient_profile_id string, recipient_state string, program_year int"))
    assert sorted(map(tuple, got.collect())) == [("1", "WV"), ("3", "OH")]


def test_a_specialty_with_its_own_pattern_gets_its_own_model(spark):
    # the retention of dental profiles runs against that of all others
    profiles = make_profiles(spark, 700, 4, flip=("Dental",))
    name = source()
    # one level for all specialties: the shared model cannot tell them apart
    blind = forest.ForestSettings(num_trees=10, max_depth=5, seed=0, min_frequency=10_000)
    registry = groups.fit_specialty_models(profiles, name, settings=blind).cache()
    got = {r.specialty: r for r in registry.collect()}
    assert {"Eye", "Dental"} <= got.keys() and got["Dental"].use_own and got["Dental"].auc_own > 0.7 > got["Dental"].auc_shared
    sizes = {r.specialty: r["count"] for r in profiles.groupBy("specialty").count().collect()}
    assert all(r.n == sizes[s] >= 50 and 0 <= r.auc_own <= 1 for s, r in got.items())
    model, _ = forest.holdout_model(profiles, name, blind)
    scored = groups.score_by_specialty(profiles, registry, model)
    assert scored.count() == 700 and scored.where("own_model").select("specialty").distinct().count() == sum(r.use_own for r in got.values())
    assert groups.fit_specialty_models(profiles, name, settings=blind).select("path").first().path in {r.path for r in got.values()}


def test_random_labels_cannot_be_predicted(spark):
    """A profile that its own fit had seen would be recognised; without that, areas stay near one half."""
    profiles = make_profiles(spark, 900, 5, random_labels=True)
    name = source()
    deep = forest.ForestSettings(num_trees=10, max_depth=20, min_instances_per_node=1, seed=0)
    for r in groups.fit_specialty_models(profiles, name, settings=deep).where("n > 300").collect():
        assert abs(r.auc_own - 0.5) < 0.12 and abs(r.auc_shared - 0.5) < 0.12


def test_specialties_without_both_classes_have_no_model(spark):
    profiles = make_profiles(spark, 200, 6).withColumn("retenu", F.lit(1))
    assert groups.fit_specialty_models(profiles, source(), settings=SMALL).count() == 0


def test_fits_are_bounded_and_scores_are_not(spark):
    profiles = make_profiles(spark, 900, 7)
    few = forest.ForestSettings(num_trees=5, max_depth=5, max_fit_rows=300)
    kept = forest.bounded(profiles, few)
    assert 230 < kept.count() < 370 and abs(kept.agg(F.avg("retenu")).first()[0] - profiles.agg(F.avg("retenu")).first()[0]) < 0.1
    assert forest.bounded(profiles, SMALL) is profiles
    assert forest.fit_retention_model(profiles, few).score(profiles).count() == 900
