"""Incremental cleaning over two made-up landing files."""

import tempfile

from paylens.schema import RAW_SCHEMA
from paylens.streaming import start_incremental_clean


def test_incremental_clean_appends_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="paylens-stream-")
    rows = [("1", "T", "WV", "A|B", " acme ", "10.00", "Gift", "2022", "01/01/2022"),
            ("1", "T", "WV", "A|B", "ACME", "10.00", "Gift", "2022", "01/01/2022"),
            ("", "T", "WV", "", "ACME", "5.00", "Gift", "2022", "01/01/2022")]
    spark.createDataFrame(rows, RAW_SCHEMA).write.parquet(f"{root}/landing/part1")
    spark.createDataFrame([("2", "T", "WV", "C|D", "Beta", "3.00", "Gift", "2023", "")], RAW_SCHEMA) \
        .write.parquet(f"{root}/landing/part2")
    q = start_incremental_clean(spark, f"{root}/landing/*", f"{root}/table", f"{root}/ckpt")
    q.awaitTermination(120)
    out = spark.read.parquet(f"{root}/table")
    assert sorted((r.covered_recipient_profile_id, r.program_year) for r in out.collect()) == [("1", 2022), ("2", 2023)]
    again = start_incremental_clean(spark, f"{root}/landing/*", f"{root}/table", f"{root}/ckpt")
    again.awaitTermination(120)
    assert spark.read.parquet(f"{root}/table").count() == 2
