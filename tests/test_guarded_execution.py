"""Execution of generated statements: what is refused and what is kept. Statements are made up for the tests."""

import json

import pytest

from paylens.models import metrics


def test_baseline_of_an_empty_table(spark):
    row = metrics.majority_baseline(spark.createDataFrame([], "profile_id string, label int, score double, specialty string")).first()
    assert row.n == 0 and row.accuracy is None
