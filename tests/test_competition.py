"""Loyalty, spend at risk, download completeness and pseudonyms against plain versions."""

import hashlib
import hmac
import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paylens.operators import competition
from paylens.plans import payment_jobs
from paylens.questions import pseudonyms
from paylens.schema import RAW_SCHEMA
from paylens.sources.api_ledger import download_completeness


def _year(text):
    try:
        return int(float(text)) if float(text).is_integer() else None
    except (TypeError, ValueError):
        return None


def plain_loyalty(rows):
    paid = defaultdict(lambda: (set(), set()))
    for r in rows:
        name, year = (r[4] or "").upper().strip(), _year(r[7])
        if name and r[0] and year in (2022, 2023):
            paid[name][year - 2022].add(r[0])
    active = set().union(*[after for _, after in paid.values()])
    return sorted((name, len(a), len(a & b), len((a - b) & active), len(a - active), len(b - a), len(a & b) / len(a) if a else 0.0)
                  for name, (a, b) in paid.items())


def test_loyalty_equals_a_plain_count(spark, sf0001):
    for table in ("payments_raw",):
        raw = spark.read.parquet(f"{sf0001}/{table}.parquet").select(RAW_SCHEMA.names)
        got = sorted(map(tuple, payment_jobs.manufacturer_loyalty(spark, sf0001).collect()))
        assert got == plain_loyalty(raw.collect())
        assert all(n == kept + moved + lost for _, n, kept, moved, lost, _, _ in got)


def test_loyalty_ignores_spelling_and_repeated_rows(spark):
    # made up for the test
    rows = [("1", "Acme", "2022"), ("1", " ACME\t", "2022.0"), ("1", "acme", "2023"), ("2", "Acme", "2022"), ("2", "Straße", "2023"), ("3", "Acme", "2022"),
            ("", "Acme", "2022"), (None, "Acme", "2023"), ("4", None, "2023"), ("5", " ", "2023"), ("6", "STRASSE", "2021"), ("7", "STRASSE", "x")]
    raw = spark.createDataFrame([(i, None, None, None, p, None, None, y, None) for i, p, y in rows], RAW_SCHEMA)
    got = {r.manufacturer: tuple(r)[1:] for r in competition.manufacturer_loyalty(raw).collect()}
    assert got == {"ACME": (3, 1, 1, 1, 0, 1 / 3), "STRASSE": (0, 0, 0, 0, 1, 0.0)}
    assert competition.manufacturer_loyalty(raw.limit(0)).count() == 0


def test_spend_at_risk_counts_each_professional_once(spark):
    payments = spark.createDataFrame(
        [("1", "A", 10.0, 2023), ("1", "A", None, 2023), ("1", "B", 5.0, 2023), ("2", "A", 30.0, 2023), ("2", "A", 1.0, 2022), ("2", None, 7.0, 2023)],
        "covered_recipient_profile_id string, applicable_manufacturer_or_applicable_gpo_making_payment_name string, amount double, program_year int") \
        .withColumn("total_amount_of_payment_usdollars", F.col("amount").cast("decimal(18,2)"))
    forecast = spark.createDataFrame([("1", 0.75, True), ("2", 0.5, None)], "covered_recipient_profile_id string, p_retained double, low_confidence boolean")
    got = {r.manufacturer: (r.n_hcps, float(r.total_amount), r.expected_lost, r.spend_at_risk, r.n_low_confidence) for r in competition.spend_at_risk(payments, forecast).collect()}
    assert got == {"A": (2, 40.0, 0.75, 17.5, 1), "B": (1, 5.0, 0.25, 1.25, 1)}


def page(run, offset, body, status=200, at=1, number=0, year=2022):
    return run, year, "WV", offset, status, at, number, body


def test_completeness_of_odd_downloads(spark):
    records = [{"a": "1"}, {"a": None}]
    # made up for the test: every way in which a saved response can be unusable
    rows = [page(1, 0, json.dumps({"count": 4, "results": records})), page(1, 2, json.dumps({"count": 9, "results": records})),
            page(1, 2, json.dumps({"count": 4, "results": records * 5}), at=2), page(1, 0, "busy", 503, at=0),
            page(2, 0, "busy", 503), page(2, 0, "[1, 2]"), page(2, 0, "{broken"), page(2, 0, "null"),
            page(3, 0, json.dumps({"results": None})), page(4, 500, json.dumps({"count": 2, "results": records})),
            page(5, 0, json.dumps({"count": 3, "results": records}), number=2), page(5, 0, json.dumps({"count": 2}), number=1),
            page(5, 0, json.dumps({"count": 1, "results": records}), year=2023)]
    pages = spark.createDataFrame(rows, "run_id long, program_year int, state string, page_offset long, http_status int, fetched_at int, page_id long, body string")
    got = sorted(tuple(r)[:2] + tuple(r)[3:] for r in download_completeness(pages).collect())
    assert got == [(1, 2022, 4, 4, True), (2, 2022, None, 0, False), (3, 2022, 0, 0, True), (4, 2022, None, 2, False), (5, 2022, 2, 0, False), (5, 2023, 1, 2, True)]


def test_completeness_equals_a_plain_version(spark, sf0001):
    runs, seen = {}, {}
    for r in sorted(spark.read.parquet(f"{sf0001}/api_pages.parquet").collect(), key=lambda r: (r.fetched_at, r.page_id)):
        key = r.run_id, r.program_year, r.state
        runs.setdefault(key, [None, 0])
        try:
            body = json.loads(r.body) if r.http_status == 200 else None
        except ValueError:
            body = None
        if isinstance(body, dict) and seen.setdefault((*key, r.page_offset), r.page_id) == r.page_id:
            runs[key][1] += len(body.get("results") or [])
            if r.page_offset == 0:
                runs[key][0] = body.get("count") or 0
    want = sorted((*k, e, n, e is not None and n >= e) for k, (e, n) in runs.items())
    assert sorted(map(tuple, payment_jobs.api_download_completeness(spark, sf0001).collect())) == want


@pytest.mark.parametrize("secret", [b"made up for the test", b"long" * 40])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    view = spark.createDataFrame([("1", 5), ("1", 5), (" 1", 6), ("2", None)], "professionnel_id string, montant int")
    got = pseudonyms.pseudonymised(view, secret)
    assert got.columns == ["pseudonym", "montant"]
    want = sorted((hmac.new(secret, i.encode(), hashlib.sha256).hexdigest(), str(m)) for i, m in [("1", 5), ("1", 5), (" 1", 6), ("2", None)])
    assert sorted((r.pseudonym, str(r.montant)) for r in got.collect()) == want
    plan = got._jdf.queryExecution().toString()
    inner = bytes(b ^ 0x36 for b in (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0"))
    assert secret.decode() not in plan and inner[:8].hex() not in plan.lower() and not re.search(r"X'[0-9A-Fa-f]{16}", plan)


def test_overlap_counts_shared_professionals_once(spark):
    # made up for the test
    rows = [("1", "Beta"), ("1", "alpha "), ("1", "ALPHA"), ("2", "Alpha"), ("2", "Beta"), ("3", "Beta"), ("3", None), ("", "Alpha"), ("4", "Gamma"), ("5", " ")]
    raw = spark.createDataFrame([(i, None, None, None, p, None, None, None, None) for i, p in rows], RAW_SCHEMA)
    assert list(map(tuple, competition.competitor_overlap(raw).collect())) == [("ALPHA", "BETA", 2, 2, 3, 2 / 3)]
    assert competition.competitor_overlap(raw.limit(0)).count() == 0
