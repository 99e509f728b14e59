"""Scripted refreshes that write the workflow's tables.

``prepare_retention_dataset`` is the single-state refresh: slice one state,
clean in the scripted order, audit both years, build the labelled profiles and
replace the stored payments and profile tables.  ``end_to_end_refresh``
rebuilds every downstream table from raw payments.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.models import forest, segments
from paylens.operators import cleaning, features, quality
from paylens.operators.ordered import fitted_row
from paylens.session import cut_lineage, shared_dir
from paylens.sources.tables import read_payments_raw, write_table


def output_dir(spark: SparkSession, source: str, job: str) -> str:
    """Folder in the shared area for the tables one job writes from one source."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/paylens-tables/{job}-{digest}"


def prepare_retention_dataset(raw: DataFrame, out_dir: str, state: str = "WV", year_n: int = 2022,
                              year_n1: int = 2023) -> DataFrame:
    """Profiles of one state's professionals for ``year_n``, labelled by ``year_n1``.

    Writes ``out_dir/payments`` (both cleaned years, partitioned by year) and
    ``out_dir/hcp_features``; prints the audit of each year and the cohort
    size and retention rate; returns the stored profiles.
    """
    spark = raw.sparkSession
    sliced = raw.where(F.col("recipient_state") == state)
    clean = cleaning.clean_payments_script_order(sliced).where(F.col("program_year").isin(year_n, year_n1))
    write_table(clean, f"{out_dir}/payments", partition_by=["program_year"])
    stored = spark.read.parquet(f"{out_dir}/payments")
    for row in quality.quality_audit(stored).orderBy("program_year").collect():
        print(f"audit {state} {row['program_year']}: rows={row['n_rows']} professionals={row['n_hcps']} "
              f"missing_amount={row['missing_amount']} total={row['total_amount']} "
              f"top_natures={[(t['nature'], t['n']) for t in row['top_natures']]}")
    profiles = features.refresh_hcp_features(stored, f"{out_dir}/hcp_features", year_n, year_n1)
    kpi = fitted_row(profiles.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("retenu").cast("double")).alias("r")))
    print(f"profiles {year_n}: {kpi['n']} | retention in {year_n1}: {kpi['r'] or 0:.1%}")
    return profiles


def end_to_end_refresh(raw: DataFrame, out_dir: str, source: str,
                       settings: forest.ForestSettings = forest.ForestSettings()) -> DataFrame:
    """Rebuild cleaned payments, profiles, model metrics, importances, segments and fairness.

    Every result is written under ``out_dir``; the returned manifest lists
    each table with its row count.
    """
    spark = raw.sparkSession
    clean = cleaning.clean_payments(raw)
    write_table(clean, f"{out_dir}/payments", partition_by=["program_year"])
    payments = spark.read.parquet(f"{out_dir}/payments")
    profiles = features.refresh_hcp_features(payments, f"{out_dir}/hcp_features")
    profiles = cut_lineage(profiles)
    outputs = {
        "model_evaluation": forest.retention_model_evaluation(profiles, source, settings),
        "feature_importance": forest.feature_importance(profiles, source, settings=settings),
        "segments": segments.engagement_segmentation(profiles),
        "fairness_report": forest.fairness_report(profiles, source, settings=settings),
    }
    seg_path = f"{out_dir}/segments"
    for name, df in outputs.items():
        write_table(df, f"{out_dir}/{name}")
    write_table(segments.segment_summary(profiles, spark.read.parquet(seg_path)), f"{out_dir}/segment_summary")
    names = ["payments", "hcp_features", *outputs, "segment_summary"]
    manifest = [(n, f"{out_dir}/{n}", spark.read.parquet(f"{out_dir}/{n}").count()) for n in names]
    return spark.createDataFrame(manifest, "table string, path string, n_rows bigint")


def prepare_retention_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_retention_dataset(read_payments_raw(spark, base_dir),
                                     output_dir(spark, base_dir, "prepare-retention"))


def end_to_end_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return end_to_end_refresh(read_payments_raw(spark, base_dir), output_dir(spark, base_dir, "end-to-end"),
                              base_dir)
