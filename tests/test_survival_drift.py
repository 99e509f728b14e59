"""Survival curves and profile drift on cases worked out by hand."""

import pytest

from paylens.operators.cohorts import engagement_survival
from paylens.operators.drift import profile_drift

ID = "covered_recipient_profile_id"


def test_survival_counts_those_still_active_as_at_risk_only(spark):
    rows = [("a", "X", "2023-01-15"),  # lost in month 6
            ("b", "X", "2023-09-30"),  # active until the end, month 3
            ("c", "X", "2023-04-30"), ("c", "Y", "2023-09-01"), ("c", "Y", "2024-05-01"),  # a tie of X and Y; active, month 8
            ("d", "Y", "2023-12-31"), ("e", "Y", "2024-01-01"), ("f", "Y", "13/40/2023"), (None, "Y", "2023-01-01")]
    payments = spark.createDataFrame(rows, f"{ID} string, specialty string, date_of_payment string")
    got = {(r.specialty, r.month): (r.n_at_risk, r.n_lost, r.survival) for r in engagement_survival(payments).collect()}
    want = {("X", m): (3 if m <= 3 else 2 if m <= 6 else 1, int(m == 6), 1.0 if m < 6 else 0.5) for m in range(9)}
    assert got == want | {("Y", 0): (1, 0, 1.0)}
    assert engagement_survival(payments.limit(0)).count() == 0


def test_drift_is_symmetric_and_between_its_bounds(spark):
    schema = "size double, rare double, specialty string"
    one = spark.createDataFrame([(1.0, None, "A"), (2.0, None, "A"), (3.0, None, "B"), (4.0, None, "B")], schema)
    other = spark.createDataFrame([(3.0, 1.0, "C"), (4.0, None, "C")], schema)

    def drift(a, b):
        return {r.feature: tuple(r)[1:] for r in profile_drift(a, b, ["size", "rare"]).collect()}

    assert drift(one, other) == {"size": (2.5, 3.5, 0.5), "rare": (None, 1.0, None), "specialty": (None, None, 1.0)}
    assert {k: v[2] for k, v in drift(other, one).items()} == {k: v[2] for k, v in drift(one, other).items()}
    assert drift(one, one)["size"] == (2.5, 2.5, 0.0) and drift(one, one)["specialty"][2] == pytest.approx(0)
    assert {v[2] for v in drift(one, other.limit(0)).values()} == {None}
