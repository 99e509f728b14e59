"""The yearly bulk download: mixed-case headers, extra columns, copied records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.schema import CMS, PaymentColumns


def read_bulk_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read bulk CSV files with a header row, every column as text."""
    return spark.read.option("header", True).option("inferSchema", False).option("multiLine", True) \
        .option("escape", '"').csv(path)


def bulk_payments(bulk: DataFrame, cols: PaymentColumns = CMS, record_id: str = "record_id") -> DataFrame:
    """The nine payment columns of a bulk table (plus the record id), one row per record.

    Header names are matched case-insensitively; a record present twice is
    kept once (the copies are identical), which shuffles on the record id
    alone.
    """
    lower = bulk.select(*[F.col(f"`{c}`").alias(c.lower()) for c in bulk.columns])
    wanted = [record_id, *cols.raw_columns()]
    present = [c for c in wanted if c in lower.columns]
    out = lower.select(*present)
    if record_id in present:
        out = out.dropDuplicates([record_id])
    return out.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in wanted])
