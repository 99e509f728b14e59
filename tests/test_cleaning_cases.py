"""Hand-computed cleaning and profile results on a dozen made-up payments."""

import pytest
from pyspark.sql import functions as F

from paylens.operators.cleaning import clean_payments, clean_payments_script_order, cleaning_report, marked_copies
from paylens.operators.features import build_hcp_features
from paylens.schema import RAW_SCHEMA, SPEAKER_LABEL

FOOD, TRAVEL, CONSULT = "Food and Beverage", "Travel and Lodging", "Consulting Fee"

# Made-up payments: copies, a payer spelling variant, a date-only variant, a NULL
# specialty, an invalid amount and an empty id.
ROWS = [
    ("1", "T", "WV", "Dental|Ortho", "Acme", "10.00", FOOD, "2022", "01/05/2022"),
    ("1", "T", "WV", "Dental|Ortho", "Acme", "10.00", FOOD, "2022", "01/05/2022"),
    ("1", "T", "WV", "Dental|Ortho", " ACME ", "10.00", FOOD, "2022", "01/05/2022"),
    ("1", "T", "WV", "Dental|Ortho", "Acme", "10.00", FOOD, "2022", "02/05/2022"),
    ("1", "T", "WV", "Allopathic|Family", "Beta", "80.00", CONSULT, "2022", "03/01/2022"),
    ("2", "T", "WV", None, "Beta", "n/a", "Education", "2022", "03/02/2022"),
    ("3", "T", "WV", "Eye|Optometrist", "Beta", "30.00", TRAVEL, "2022", "04/01/2022"),
    ("3", "T", "WV", "Dental|General", "Beta", "10.00", "Gift", "2022", "04/02/2022"),
    ("", "T", "WV", "", "Beta", "500.00", "Education", "2022", "05/01/2022"),
    ("1", "T", "WV", "Dental|Ortho", "Acme", "5.00", FOOD, "2023", "01/10/2023"),
    ("4", "T", "WV", "Eye|Optometrist", "Beta", "7.00", FOOD, "2023", "06/01/2023"),
    ("4", "T", "WV", "Eye|Optometrist", "Beta", "7.00", FOOD, "2023", "07/01/2023"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_only_rows_that_may_have_copies_are_compared(raw):
    marked = marked_copies(raw).where("_copied").collect()
    assert {(r.covered_recipient_profile_id, r.date_of_payment) for r in marked} == {("1", "01/05/2022")} and len(marked) == 3


def test_default_order_keeps_nine_rows(raw):
    assert clean_payments(raw).count() == 9


def test_script_order_keeps_eight_rows(raw):
    assert clean_payments_script_order(raw).count() == 8


def test_cleaning_report(raw):
    r = cleaning_report(raw).first()
    assert (r.ids_dropped, r.specialties_changed, r.names_changed, r.duplicates_removed, r.rows_out) == (1, 10, 11, 2, 9)


def test_cleaning_is_idempotent(raw):
    once = clean_payments(raw)
    twice = clean_payments(once.drop("specialty").withColumns({
        "total_amount_of_payment_usdollars": F.col("total_amount_of_payment_usdollars").cast("string"),
        "program_year": F.col("program_year").cast("string")}))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def test_profiles(raw):
    f = {r.covered_recipient_profile_id: r for r in build_hcp_features(clean_payments(raw)).collect()}
    assert set(f) == {"1", "2", "3"}
    a = f["1"]
    assert (a.n_payments, a.total_amount, a.median_amount, a.n_manufacturers, a.n_natures) == (3, 100.0, 10.0, 2, 2)
    assert a.mean_amount == pytest.approx(33.3333333)
    assert (a.specialty, a.share_food, a.share_consulting, a.retenu) == ("Dental", 0.2, 0.8, 1)
    b = f["2"]
    assert (b.n_payments, b.total_amount, b.mean_amount, b.median_amount, b.specialty, b.retenu) == \
        (1, 0.0, None, None, "Unknown", 0)
    assert (b.share_food, b.share_travel, b.share_consulting, b.share_speaker, b.share_education) == (0, 0, 0, 0, 0)
    c = f["3"]
    assert (c.n_payments, c.total_amount, c.mean_amount, c.median_amount, c.specialty) == (2, 40.0, 20.0, 20.0, "Dental")
    assert (c.share_travel, c.retenu) == (0.75, 0)


def test_next_year_changes_only_the_label(spark, raw):
    base = build_hcp_features(clean_payments(raw)).orderBy("covered_recipient_profile_id")
    extra = spark.createDataFrame([("2", "T", "WV", "X|Y", "Zeta", "1.00", SPEAKER_LABEL, "2023", "01/01/2023")],
                                  RAW_SCHEMA)
    changed = build_hcp_features(clean_payments(raw.unionByName(extra))).orderBy("covered_recipient_profile_id")
    for x, y in zip(base.collect(), changed.collect()):
        assert x.asDict() | {"retenu": None} == y.asDict() | {"retenu": None}
    assert [r.retenu for r in changed.collect()] == [1, 1, 0]


def test_amount_and_year_parsing(spark):
    from paylens.functions import parse_amount, parse_year

    df = spark.createDataFrame([(v,) for v in ["10.00", " 12.50 ", "1e2", "inf", "NaN", "$25.00", "1,250.00",
                                               "12.345", "-5.5", "", None, "2022.0", "2022.5"]], "s string")
    got = [(r.a, r.y) for r in df.select(parse_amount("s").cast("double").alias("a"),
                                        parse_year("s").alias("y")).collect()]
    amounts = [a for a, _ in got]
    assert amounts == [10.0, 12.5, 100.0, None, None, None, None, 12.35, -5.5, None, None, 2022.0, 2022.5]
    assert got[11][1] == 2022 and got[12][1] is None


def test_names_use_full_unicode_upper_case(spark):
    from paylens.functions import normalize_name

    df = spark.createDataFrame([("\tstraße gmbh ",), (" café ",)], "s string")
    assert [r[0] for r in df.select(normalize_name("s")).collect()] == ["STRASSE GMBH", "CAFÉ"]
