"""Stored tables are written once and follow their source."""

import glob
import uuid

from pyspark.sql import functions as F

from paylens.plans import model_jobs, payment_jobs
from paylens.session import materialize, released_shuffles, shared_dir, stored_once


def copies(spark, name):
    return glob.glob(f"{shared_dir(spark).removeprefix('file:')}/paylens-tables/{name}-*")


def test_one_copy_while_the_source_is_unchanged(spark, tmp_path):
    source, name = f"{tmp_path}/source", f"once-{uuid.uuid4().hex}"
    spark.range(5).write.parquet(source)

    def table():
        return stored_once(spark.read.parquet(source).withColumn("part", F.col("id") % 2), name, source, ["part"])

    assert table().count() == table().count() == 5 and len(copies(spark, name)) == 1
    spark.range(3).write.mode("append").parquet(source)
    # other files give another copy, and the one made before goes
    assert table().count() == 8 and len(copies(spark, name)) == 1
    assert table().columns == ["id", "part"]
    stored_once(spark.read.parquet(source).withColumn("part", F.col("id") % 3), name, source, ["part"])
    assert len(copies(spark, name)) == 1


def test_jobs_share_the_clean_table(spark, sf0001):
    payment_jobs.quality_audit(spark, sf0001).collect()
    before = copies(spark, "clean-payments")
    payment_jobs.dashboard_kpis(spark, sf0001).collect()
    model_jobs.stratified_split(spark, sf0001).first()
    assert before and copies(spark, "clean-payments") == before


def test_jobs_share_the_profiles(spark, sf0001):
    model_jobs.stratified_split(spark, sf0001).first()
    before = copies(spark, "model-profiles")
    model_jobs.one_hot_specialty(spark, sf0001).first()
    assert before and copies(spark, "model-profiles") == before


def test_empty_input_gives_an_empty_result(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/payments_raw.parquet").limit(0).write.parquet(f"{tmp_path}/payments_raw.parquet")
    assert payment_jobs.quality_audit(spark, str(tmp_path)).count() == 0
    assert payment_jobs.retention_by_specialty(spark, str(tmp_path)).count() == 0
    assert materialize(spark.range(0).withColumn("p", F.lit(1)), "empty", ["p"]).columns == ["id", "p"]


def test_settings_are_put_back(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with released_shuffles(spark):
        assert spark.conf.get(setting) == "true" and spark.range(9).repartition(3).count() == 9
    assert spark.conf.get(setting) == before
