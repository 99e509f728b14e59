"""Which downloads from the paged API are complete.

Saved responses are reduced to a few numbers each, page by page, before
anything is shuffled, so long bodies never leave the task that reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = ["run_id", "program_year", "state"]


def page_ledger(pages: DataFrame) -> DataFrame:
    """One row per saved response: whether it counts, the total it reports and its number of records.

    A response counts if it succeeded and its body is a JSON object.  All
    others are failed attempts; their numbers are NULL.
    """
    counts = (F.col("http_status") == 200) & F.expr("json_object_keys(body)").isNotNull()
    body = F.from_json("body", "count STRING, results ARRAY<STRING>")
    read = pages.select(*SLICE, "page_offset", "fetched_at", "page_id", F.coalesce(counts, F.lit(False)).alias("counts"), body.alias("page"))
    return read.select(*SLICE, "page_offset", "fetched_at", "page_id", "counts",
                       F.when(F.col("counts"), F.coalesce(F.col("page.count").try_cast("long"), F.lit(0))).alias("total"),
                       F.when(F.col("counts"), F.coalesce(F.size("page.results"), F.lit(0))).alias("records"))


def download_completeness(pages: DataFrame) -> DataFrame:
    """Expected and received records of each fetch of a (program year, state) slice.

    The total of the page at offset 0 holds, whatever later pages report.  Of
    a page fetched several times the earliest response counts.  A fetch with
    failed attempts only has its row too.
    """
    first = F.min_by(F.struct("total", "records"), F.struct("fetched_at", "page_id"))
    # failed attempts keep their fetch in the result without changing its numbers
    chosen = page_ledger(pages).groupBy(*SLICE, F.when(F.col("counts"), F.col("page_offset")).alias("offset"), "counts").agg(first.alias("page"))
    expected = F.max(F.when(F.col("counts") & (F.col("offset") == 0), F.col("page.total")))
    received = F.coalesce(F.sum(F.when(F.col("counts"), F.greatest("page.records", F.lit(0)))), F.lit(0)).cast("long")
    runs = chosen.groupBy(*SLICE).agg(expected.alias("expected"), received.alias("received"))
    return runs.withColumn("complete", F.coalesce(F.col("received") >= F.col("expected"), F.lit(False)))
