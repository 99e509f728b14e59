"""Saved API pages, the parallel API reader and the bulk download, on made-up inputs."""

import datetime as dt
import json

from paylens.sources import api_pages, api_source, bulk

PAGE_COLS = "page_id bigint, run_id bigint, program_year int, state string, page_offset bigint, page_limit int, " \
            "http_status int, fetched_at timestamp, body string"


def _body(count, ids):
    return json.dumps({"count": count, "results": [{"covered_recipient_profile_id": str(i), "record_id": str(i),
                                                    "program_year": "2022"} for i in ids]})


def test_saved_pages_follow_the_paging_rules(spark):
    t = dt.datetime(2024, 6, 1)
    # made-up run: failed attempt, refetched page, growing counts and an empty page
    pages = [
        (1, 1, 2022, "WV", 0, 2, 200, t, _body(5, [1, 2])),
        (2, 1, 2022, "WV", 2, 2, 503, t, "upstream request timeout"),
        (3, 1, 2022, "WV", 2, 2, 200, t + dt.timedelta(seconds=5), _body(7, [3, 4])),
        (4, 1, 2022, "WV", 2, 2, 200, t + dt.timedelta(hours=3), _body(7, [3, 4])),
        (5, 1, 2022, "WV", 4, 2, 200, t, _body(7, [5, 6])),
        (6, 1, 2022, "WV", 6, 2, 200, t, _body(7, [7])),
        (7, 2, 2023, "WV", 0, 2, 200, t, _body(9, [8, 9])),
        (8, 2, 2023, "WV", 2, 2, 200, t, _body(9, [])),
        (9, 2, 2023, "WV", 4, 2, 200, t, _body(9, [10])),
    ]
    df = spark.createDataFrame(pages, PAGE_COLS)
    got = sorted(int(r.record_id) for r in api_pages.api_page_records(df).collect())
    assert got == [1, 2, 3, 4, 5, 6, 8, 9]
    raw = api_pages.api_payments(df)
    assert raw.columns[0] == "covered_recipient_profile_id" and raw.where("date_of_payment IS NULL").count() == 8


def test_parallel_reader_with_injected_fetcher(spark):
    api_source.register(spark)
    df = (spark.read.format("paged_payments_api").option("url", "http://api.invalid/payments")
          .option("state", "WV").option("page_size", "500").option("pages_per_partition", "1")
          .option("fetcher", "tests.fake_api:fetch").load())
    assert df.rdd.getNumPartitions() == 3
    ids = [int(r.record_id) for r in df.select("record_id").collect()]
    assert sorted(ids) == list(range(1234))


def test_bulk_headers_and_copies(spark):
    rows = [("1", "NEW", "10", "WV", "2022"), ("1", "NEW", "10", "WV", "2022"), ("2", "CHANGED", "11", "OH", "2023")]
    df = spark.createDataFrame(rows, "Record_ID string, Change_Type string, Covered_Recipient_Profile_ID string, "
                                     "Recipient_State string, Program_Year string")
    out = bulk.bulk_payments(df)
    assert out.count() == 2
    assert out.columns[:2] == ["record_id", "covered_recipient_profile_id"] and len(out.columns) == 10
    assert out.where("covered_recipient_type IS NULL").count() == 2
