"""Jobs over the payments extract: cleaning, audits, descriptions, cohorts and profiles.

Each function takes a ``SparkSession`` and the folder that holds the Parquet
tables, and returns the job's result as a DataFrame (nothing is collected).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import cleaning, cohorts, competition, concentration, describe, drift, features, quality
from paylens.session import cut_lineage, materialize, shared_dir, stored_once
from paylens.sources.api_ledger import download_completeness
from paylens.sources.api_pages import api_page_records
from paylens.sources.api_pages import api_payments as from_pages
from paylens.sources.bulk import bulk_payments as from_bulk
from paylens.sources.tables import load_table, read_payments_raw


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_payments_raw(spark, base_dir)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_payments(_raw(spark, base_dir))


def clean_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean(spark, base_dir)


def clean_payments_script_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_payments_script_order(_raw(spark, base_dir))


def cleaning_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_report(_raw(spark, base_dir))


def stored_clean_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned payments, one copy (partitioned by year) for all jobs that read them in several branches."""
    return stored_once(_clean(spark, base_dir), "clean-payments", f"{base_dir}/payments_raw.parquet", partition_by=["program_year"])


def hcp_features(spark: SparkSession, base_dir: str, year: int = 2022) -> DataFrame:
    return features.build_hcp_features(stored_clean_payments(spark, base_dir), year, year + 1)


def store_hcp_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the profiles, replace the stored ``hcp_features`` table in the shared folder, return it."""
    digest = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    path = f"{shared_dir(spark)}/paylens-tables/hcp_features-{digest}"
    return features.refresh_hcp_features(stored_clean_payments(spark, base_dir), path)


def retention_by_specialty(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.retention_by_specialty(hcp_features(spark, base_dir))


def dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.dashboard_kpis(hcp_features(spark, base_dir))


# --- audits -----------------------------------------------------------------

def quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.quality_audit(stored_clean_payments(spark, base_dir))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.missing_profile(_raw(spark, base_dir))


def missing_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.missing_by_group(_raw(spark, base_dir))


def duplicate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_summary(_raw(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows(_raw(spark, base_dir))


def spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.spelling_variants(_raw(spark, base_dir))


def label_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.label_consistency(_raw(spark, base_dir))


def multi_specialty_hcps(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.multi_specialty_hcps(_raw(spark, base_dir))


def grain_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.grain_summary(_raw(spark, base_dir))


def date_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_coverage(_raw(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.table_shape(load_table(spark, base_dir, "payments_raw"))


# --- descriptions -----------------------------------------------------------

def top_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.top_values(_raw(spark, base_dir))


def amount_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.amount_describe(_raw(spark, base_dir))


def amount_skewness(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.amount_skewness(_raw(spark, base_dir))


def activity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.activity_stats(_raw(spark, base_dir))


def clipped_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return describe.clipped_histogram(raw, "amount").unionByName(describe.clipped_histogram(raw, "activity"))


def log_amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = _raw(spark, base_dir)
    return describe.log_amount_histogram(raw, log=True).unionByName(describe.log_amount_histogram(raw, log=False))


def amount_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.amount_density(_raw(spark, base_dir))


def manufacturer_specialty_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.manufacturer_specialty_crosstab(_raw(spark, base_dir))


def nature_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.nature_mix(_raw(spark, base_dir))


def monthly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.monthly_activity(_raw(spark, base_dir))


def peak_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.peak_month(monthly_activity(spark, base_dir))


def annual_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.annual_summary(_raw(spark, base_dir))


def year_over_year_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.year_over_year_growth(annual_summary(spark, base_dir))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.approx_amount_quantiles(_raw(spark, base_dir))


def approx_distinct_hcps(spark: SparkSession, base_dir: str) -> DataFrame:
    return describe.approx_distinct_hcps(_clean(spark, base_dir))


# --- concentration ----------------------------------------------------------

def specialty_volume_value_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration.specialty_volume_value_ranks(_raw(spark, base_dir))


def high_unit_value_specialties(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration.high_unit_value_specialties(_raw(spark, base_dir))


def hcp_lorenz_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration.hcp_lorenz_curve(_raw(spark, base_dir))


def pareto_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration.pareto_share(hcp_lorenz_curve(spark, base_dir))


def top_decile_value_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration.top_fraction_share(hcp_lorenz_curve(spark, base_dir))


def manufacturer_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration.manufacturer_market_share(_raw(spark, base_dir))


def top_manufacturer_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    return concentration.top_n_concentration(manufacturer_market_share(spark, base_dir))


# --- cohorts ----------------------------------------------------------------

def year_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.year_cohort(_clean(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.cohort_retention(_clean(spark, base_dir))


def lost_hcps(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.lost_hcps(_clean(spark, base_dir))


def exclusivity_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.exclusivity_retention(_clean(spark, base_dir))


def inactivity_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.inactivity_churn(_clean(spark, base_dir))


def spend_drop_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.spend_drop_churn(_clean(spark, base_dir))


def manufacturer_loyalty(spark: SparkSession, base_dir: str) -> DataFrame:
    return competition.manufacturer_loyalty(_raw(spark, base_dir))


def competitor_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return competition.competitor_overlap(_raw(spark, base_dir))


def engagement_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.engagement_survival(stored_clean_payments(spark, base_dir))


def profile_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the profiles of 2023 have moved from those of 2022, on which the retention model is fitted."""
    return drift.profile_drift(*[cut_lineage(hcp_features(spark, base_dir, year)) for year in (2022, 2023)])


# --- other sources ----------------------------------------------------------

def bulk_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return from_bulk(load_table(spark, base_dir, "payments_bulk"))


def bulk_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaning.clean_payments(bulk_payments(spark, base_dir).drop("record_id"))
    return quality.quality_audit(materialize(clean, "clean-bulk", partition_by=["program_year"]))


def api_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return api_page_records(load_table(spark, base_dir, "api_pages"))


def api_download_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return download_completeness(load_table(spark, base_dir, "api_pages"))


def api_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaning.clean_payments(from_pages(load_table(spark, base_dir, "api_pages")))
    return quality.quality_audit(materialize(clean, "clean-api", partition_by=["program_year"]))
