"""Payments from saved responses of the paged JSON API.

A fetch of one (program year, state) slice is a run of pages in offset
order.  The saved pages are read with the paging rules of a fetch: the total
comes from the run's first page, paging stops at the first empty page or once
the total is reached, failed attempts are ignored and a page fetched twice
counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.schema import CMS, PaymentColumns

PAGE_SCHEMA = "count BIGINT, results ARRAY<MAP<STRING, STRING>>"
EXTRA_KEYS = ["record_id", "recipient_city"]


def usable_pages(pages: DataFrame) -> DataFrame:
    """Successful pages, one per (run, offset) (the earliest arrival), with the parsed body."""
    ok = pages.where(F.col("http_status") == 200)
    first = Window.partitionBy("run_id", "page_offset").orderBy("fetched_at", "page_id")
    ok = ok.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")
    return ok.withColumn("doc", F.from_json("body", PAGE_SCHEMA))


def api_page_records(pages: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """One row per record of the pages a paging loop would have kept, as raw text columns.

    Keys missing from a record (for example the payment date) are NULL.
    """
    parsed = usable_pages(pages)
    runs = parsed.select("run_id", "page_offset", F.col("doc.count").alias("n"),
                         F.size("doc.results").alias("k")).groupBy("run_id").agg(
        F.min_by("n", "page_offset").alias("_total"),
        F.min(F.when(F.col("k") <= 0, F.col("page_offset"))).alias("_empty_at"))
    kept = parsed.join(runs, "run_id").where(
        (F.col("page_offset") < F.col("_total"))
        & (F.col("_empty_at").isNull() | (F.col("page_offset") < F.col("_empty_at"))))
    recs = kept.select("run_id", "page_offset", F.posexplode("doc.results").alias("pos", "r"))
    keys = [*cols.raw_columns(), *EXTRA_KEYS]
    return recs.select("run_id", "page_offset", "pos", *[F.col("r").getItem(k).alias(k) for k in keys])


def api_payments(pages: DataFrame, cols: PaymentColumns = CMS) -> DataFrame:
    """The nine raw payment columns of the kept API records (input to cleaning)."""
    return api_page_records(pages, cols).select(*cols.raw_columns())
