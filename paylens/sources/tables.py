"""Parquet tables: read by name from a folder, write by replacing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.schema import CMS, PaymentColumns


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Full scan of the Parquet table ``name`` stored under ``base_dir``.

    Column pruning and filter pushdown happen when the caller selects and
    filters, so no projection is forced here.
    """
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def keep_columns(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Project the wanted columns that exist, in the wanted order; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def read_payments_raw(spark: SparkSession, base_dir: str, cols: PaymentColumns = CMS) -> DataFrame:
    """The stored raw extract, projected to the nine payment columns."""
    return keep_columns(load_table(spark, base_dir, "payments_raw"), cols.raw_columns())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stack(*dfs: DataFrame) -> DataFrame:
    """Union all of several tables, aligned by column name (missing columns become NULL)."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
