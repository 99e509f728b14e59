"""The command-line runner resolves a job, writes its result and rejects unknown modules."""

import tempfile

import pytest

from paylens.__main__ import main, resolve
from paylens.plans import payment_jobs


def test_resolve():
    assert resolve("payment_jobs.cohort_retention") is payment_jobs.cohort_retention
    with pytest.raises(SystemExit):
        resolve("os.system")


def test_main_writes_the_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="paylens-cli-") + "/cohort"
    main(["payment_jobs.cohort_retention", sf0001, "--out", out])
    row = spark.read.parquet(out).first()
    assert row.retained + row.lost == row.cohort_size
