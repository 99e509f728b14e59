"""Reference SQL (DuckDB dialect) stating what the payment operators return.

Each constant is a complete query over the raw tables, registered as views
under their own names (``payments_raw``, ``retention_scores`` ...).  The test
suite runs them in DuckDB and compares the results with the Spark operators,
so they restate each rule independently of the Spark code.
"""

# White space as Python's str.strip and Java's (?U)\s understand it.
_WS = r"[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _upper(expr: str) -> str:
    # DuckDB maps the sharp s to its capital letter; full Unicode upper case gives 'SS'
    return f"upper(replace({expr}, 'ß', 'ss'))"


AMOUNT_EXPR = "TRY_CAST(total_amount_of_payment_usdollars AS DECIMAL(18,2))"
YEAR_EXPR = ("CASE WHEN TRY_CAST(program_year AS DECIMAL(24,4)) = floor(TRY_CAST(program_year AS DECIMAL(24,4))) "
             "THEN TRY_CAST(TRY_CAST(program_year AS DECIMAL(24,4)) AS INTEGER) END")
DATE_EXPR = ("CASE WHEN regexp_full_match(date_of_payment, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
             "THEN CAST(try_strptime(date_of_payment, '%m/%d/%Y') AS DATE) "
             "WHEN regexp_full_match(date_of_payment, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN CAST(try_strptime(date_of_payment, '%Y-%m-%d') AS DATE) END")
NAME_EXPR = _strip(_upper("applicable_manufacturer_or_applicable_gpo_making_payment_name"))
ROOT_EXPR = _strip("split_part(coalesce(covered_recipient_specialty_1, 'Unknown'), '|', 1)")
LEAF_EXPR = _strip("list_extract(string_split(covered_recipient_specialty_1, '|'), -1)")

# Cleaned payments, default order: id filter, typing, specialty, payer names, dedupe.
CLEAN_PAYMENTS_SQL = f"""
SELECT DISTINCT
    covered_recipient_profile_id, covered_recipient_type, recipient_state, covered_recipient_specialty_1,
    {NAME_EXPR} AS applicable_manufacturer_or_applicable_gpo_making_payment_name,
    {AMOUNT_EXPR} AS total_amount_of_payment_usdollars,
    nature_of_payment_or_transfer_of_value,
    {YEAR_EXPR} AS program_year,
    date_of_payment,
    {ROOT_EXPR} AS specialty
FROM payments_raw
WHERE covered_recipient_profile_id IS NOT NULL AND length(covered_recipient_profile_id) > 0
"""

# Raw rows with the amount, year and date parsed (duplicates and all ids kept).
PARSED_PAYMENTS_SQL = f"""
SELECT *, {AMOUNT_EXPR} AS amount, {YEAR_EXPR} AS year, {DATE_EXPR} AS pay_date
FROM payments_raw
"""

_SPEAKER = ("Compensation for services other than consulting, including serving as faculty or as a "
            "speaker at a venue other than a continuing education program")


def _features_sql(clean_sql: str) -> str:
    shares = ",\n".join(
        f"coalesce(sum(CASE WHEN nature_of_payment_or_transfer_of_value = '{label}' "
        f"THEN total_amount_of_payment_usdollars END)::DOUBLE / nullif(coalesce(sum(total_amount_of_payment_usdollars), 0)::DOUBLE, 0), 0) AS {name}"
        for name, label in [("share_food", "Food and Beverage"), ("share_travel", "Travel and Lodging"),
                            ("share_consulting", "Consulting Fee"), ("share_speaker", _SPEAKER),
                            ("share_education", "Education")])
    return f"""
WITH clean_payments AS ({clean_sql}),
yr AS (SELECT * FROM clean_payments WHERE program_year = 2022),
nxt AS (SELECT DISTINCT covered_recipient_profile_id FROM clean_payments WHERE program_year = 2023),
spec AS (
    SELECT covered_recipient_profile_id, specialty,
           row_number() OVER (PARTITION BY covered_recipient_profile_id ORDER BY count(*) DESC, specialty) AS rn
    FROM yr GROUP BY covered_recipient_profile_id, specialty),
base AS (
    SELECT covered_recipient_profile_id,
           count(*)::BIGINT AS n_payments,
           coalesce(sum(total_amount_of_payment_usdollars), 0)::DOUBLE AS total_amount,
           sum(total_amount_of_payment_usdollars)::DOUBLE / nullif(count(total_amount_of_payment_usdollars), 0) AS mean_amount,
           median(total_amount_of_payment_usdollars::DOUBLE) AS median_amount,
           count(DISTINCT applicable_manufacturer_or_applicable_gpo_making_payment_name)::BIGINT AS n_manufacturers,
           count(DISTINCT nature_of_payment_or_transfer_of_value)::BIGINT AS n_natures,
           min(recipient_state) AS state,
           {shares}
    FROM yr GROUP BY covered_recipient_profile_id)
SELECT b.covered_recipient_profile_id, n_payments, total_amount, mean_amount, median_amount,
       n_manufacturers, n_natures, coalesce(s.specialty, 'Unknown') AS specialty, state,
       share_food, share_travel, share_consulting, share_speaker, share_education,
       CASE WHEN x.covered_recipient_profile_id IS NULL THEN 0 ELSE 1 END::INTEGER AS retenu
FROM base b
LEFT JOIN spec s ON s.covered_recipient_profile_id = b.covered_recipient_profile_id AND s.rn = 1
LEFT JOIN nxt x ON x.covered_recipient_profile_id = b.covered_recipient_profile_id
"""


HCP_FEATURES_SQL = _features_sql(CLEAN_PAYMENTS_SQL)

RETENTION_BY_SPECIALTY_SQL = f"""
WITH f AS ({HCP_FEATURES_SQL})
SELECT specialty, count(*)::BIGINT AS n_profiles, sum(retenu)::BIGINT AS n_retained,
       sum(retenu)::DOUBLE / count(*) AS retention_rate
FROM f GROUP BY specialty
"""


def _with_clean(body: str) -> str:
    return f"WITH clean_payments AS ({CLEAN_PAYMENTS_SQL}),\n{body}"


def _with_parsed(body: str) -> str:
    return f"WITH parsed AS ({PARSED_PAYMENTS_SQL}),\n{body}"


DASHBOARD_KPIS_SQL = f"""
WITH f AS ({HCP_FEATURES_SQL})
SELECT count(*)::BIGINT AS n_hcps, avg(retenu::DOUBLE) AS retention_rate, sum(total_amount) AS total_spend,
       avg(n_payments::DOUBLE) AS mean_payments FROM f
"""

CLEANING_REPORT_SQL = f"""
WITH kept AS (SELECT * FROM payments_raw
              WHERE covered_recipient_profile_id IS NOT NULL AND length(covered_recipient_profile_id) > 0)
SELECT (SELECT count(*) FROM payments_raw)::BIGINT - (SELECT count(*) FROM kept)::BIGINT AS ids_dropped,
       (SELECT count(*) FROM kept WHERE coalesce(covered_recipient_specialty_1, 'Unknown') <> {ROOT_EXPR})::BIGINT
           AS specialties_changed,
       (SELECT count(*) FROM kept WHERE coalesce(applicable_manufacturer_or_applicable_gpo_making_payment_name, '')
           <> coalesce({NAME_EXPR}, ''))::BIGINT AS names_changed,
       ((SELECT count(*) FROM kept) - (SELECT count(*) FROM ({CLEAN_PAYMENTS_SQL})))::BIGINT AS duplicates_removed,
       (SELECT count(*) FROM ({CLEAN_PAYMENTS_SQL}))::BIGINT AS rows_out
"""

QUALITY_AUDIT_SQL = _with_clean("""
base AS (SELECT program_year, count(*)::BIGINT AS n_rows, count(DISTINCT covered_recipient_profile_id)::BIGINT AS n_hcps,
                count(*) FILTER (WHERE total_amount_of_payment_usdollars IS NULL)::BIGINT AS missing_amount,
                coalesce(sum(total_amount_of_payment_usdollars), 0)::DECIMAL(28,2) AS total_amount
         FROM clean_payments WHERE program_year IS NOT NULL GROUP BY program_year),
nat AS (SELECT program_year, nature_of_payment_or_transfer_of_value AS nature, count(*)::BIGINT AS n,
               row_number() OVER (PARTITION BY program_year ORDER BY count(*) DESC, nature_of_payment_or_transfer_of_value) AS r
        FROM clean_payments WHERE program_year IS NOT NULL AND nature_of_payment_or_transfer_of_value IS NOT NULL
        GROUP BY program_year, nature_of_payment_or_transfer_of_value)
SELECT b.program_year, n_rows, n_hcps, missing_amount, total_amount,
       coalesce((SELECT list({'nature': nature, 'n': n} ORDER BY r) FROM nat WHERE nat.program_year = b.program_year AND r <= 3),
                []) AS top_natures
FROM base b
""")

_RAW_COLS = ["covered_recipient_profile_id", "covered_recipient_type", "recipient_state",
             "covered_recipient_specialty_1", "applicable_manufacturer_or_applicable_gpo_making_payment_name",
             "total_amount_of_payment_usdollars", "nature_of_payment_or_transfer_of_value", "program_year",
             "date_of_payment"]

MISSING_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    f"count(*) FILTER (WHERE {c} IN ('', 'nan'))::BIGINT AS n_blank, "
    f"CASE WHEN count(*) > 0 THEN round_even(100.0 * (count(*) FILTER (WHERE {c} IS NULL) + "
    f"count(*) FILTER (WHERE {c} IN ('', 'nan')))::DOUBLE / count(*), 1) ELSE 0.0 END AS pct_missing "
    f"FROM payments_raw" for c in _RAW_COLS)

MISSING_BY_GROUP_SQL = """
SELECT covered_recipient_type AS group_value, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE covered_recipient_profile_id IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE covered_recipient_profile_id = '')::BIGINT AS n_blank,
       count(*) FILTER (WHERE covered_recipient_profile_id <> '')::BIGINT AS n_present
FROM payments_raw GROUP BY covered_recipient_type
"""

DUPLICATE_SUMMARY_SQL = """
WITH t AS (SELECT count(*)::BIGINT AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM payments_raw))::BIGINT AS n_distinct
           FROM payments_raw)
SELECT n_rows, n_distinct, n_rows - n_distinct AS surplus,
       CASE WHEN n_rows > 0 THEN 100.0 * (n_rows - n_distinct)::DOUBLE / n_rows ELSE 0.0 END AS pct_surplus FROM t
"""

SPELLING_VARIANTS_SQL = f"""
SELECT {NAME_EXPR} AS normalised_name,
       count(DISTINCT applicable_manufacturer_or_applicable_gpo_making_payment_name)::BIGINT AS n_spellings,
       count(*)::BIGINT AS n_rows
FROM payments_raw WHERE applicable_manufacturer_or_applicable_gpo_making_payment_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT applicable_manufacturer_or_applicable_gpo_making_payment_name) >= 2
"""

LABEL_CONSISTENCY_SQL = f"""
SELECT 'nature_of_payment_or_transfer_of_value' AS column_name,
       count(DISTINCT nature_of_payment_or_transfer_of_value)::BIGINT AS n_raw,
       count(DISTINCT {_strip(_upper('nature_of_payment_or_transfer_of_value'))})::BIGINT AS n_normalised,
       count(DISTINCT nature_of_payment_or_transfer_of_value) = count(DISTINCT {_strip(_upper('nature_of_payment_or_transfer_of_value'))}) AS consistent
FROM payments_raw
"""

MULTI_SPECIALTY_HCPS_SQL = """
SELECT covered_recipient_profile_id, count(DISTINCT covered_recipient_specialty_1)::BIGINT AS n_specialties
FROM payments_raw WHERE covered_recipient_profile_id IS NOT NULL AND covered_recipient_specialty_1 IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT covered_recipient_specialty_1) >= 2
"""

GRAIN_SUMMARY_SQL = """
SELECT covered_recipient_type AS recipient_type, count(*)::BIGINT AS type_rows,
       (SELECT count(*) FROM payments_raw)::BIGINT AS n_rows,
       (SELECT count(DISTINCT covered_recipient_profile_id) FROM payments_raw)::BIGINT AS n_ids,
       (SELECT count(*) FROM payments_raw WHERE covered_recipient_profile_id IS NULL)::BIGINT AS null_id_rows
FROM payments_raw GROUP BY covered_recipient_type
"""

DATE_COVERAGE_SQL = _with_parsed("""
t AS (SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE pay_date IS NULL)::BIGINT AS n_unusable FROM parsed)
SELECT n_rows, n_unusable, CASE WHEN n_rows > 0 THEN 100.0 * n_unusable::DOUBLE / n_rows END AS pct_unusable FROM t
""")

TOP_VALUES_SQL = """
WITH c AS (SELECT nature_of_payment_or_transfer_of_value AS value, count(*)::BIGINT AS n FROM payments_raw
           WHERE nature_of_payment_or_transfer_of_value IS NOT NULL GROUP BY 1)
SELECT value, n, rank::INTEGER AS rank FROM (
    SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS rank FROM c) WHERE rank <= 6
"""

AMOUNT_DESCRIBE_SQL = _with_parsed("""
v AS (SELECT amount, amount::DOUBLE AS x FROM parsed WHERE amount IS NOT NULL)
SELECT count(*)::BIGINT AS n, sum(amount)::DOUBLE / count(*) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v
""")

AMOUNT_SKEWNESS_SQL = _with_parsed("""
v AS (SELECT amount::DOUBLE AS x FROM parsed WHERE amount IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mu, min(x) AS lo, max(x) AS hi FROM v),
c AS (SELECT n, lo, hi, (SELECT avg(power(x - mu, 2)) FROM v) AS m2, (SELECT avg(power(x - mu, 3)) FROM v) AS m3 FROM m)
SELECT n::BIGINT AS n,
       CASE WHEN n >= 3 AND hi > lo THEN m3 / power(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skew FROM c
""")

ACTIVITY_STATS_SQL = """
WITH c AS (SELECT covered_recipient_profile_id AS id, count(*) AS n FROM payments_raw
           WHERE covered_recipient_profile_id IS NOT NULL GROUP BY 1)
SELECT count(*)::BIGINT AS n_ids, quantile_cont(n::DOUBLE, 0.5) AS median_payments, max(n)::BIGINT AS max_payments,
       arg_min(id, (-n, id)) AS max_id FROM c
"""


def _hist_sql(values_cte: str, target_sql: str, lo: str, hi: str) -> str:
    return f"""
{values_cte},
b AS (SELECT ({lo}) AS lo, ({hi}) AS hi),
binned AS (SELECT CASE WHEN b.hi = b.lo THEN 1
                       ELSE least(greatest(CAST(floor((v.v - b.lo) / (b.hi - b.lo) * 50) AS INTEGER) + 1, 1), 50) END AS bin
           FROM vv v, b)
SELECT {target_sql}, g.bin::INTEGER AS bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 50 AS lower,
       CASE WHEN g.bin = 50 THEN b.hi ELSE b.lo + g.bin * (b.hi - b.lo) / 50 END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin)::BIGINT AS n
FROM range(1, 51) g(bin), b
"""


CLIPPED_HISTOGRAM_SQL = (
    "SELECT * FROM (" + _with_parsed(_hist_sql(
        "v0 AS (SELECT amount::DOUBLE AS v FROM parsed WHERE amount IS NOT NULL), "
        "cap AS (SELECT quantile_cont(v, 0.99) AS c FROM v0), vv AS (SELECT least(v, (SELECT c FROM cap)) AS v FROM v0)",
        "'amount' AS target", "SELECT min(v) FROM vv", "SELECT c FROM cap")) + ")\nUNION ALL\nSELECT * FROM (" +
    _hist_sql(
        "WITH v0 AS (SELECT count(*)::DOUBLE AS v FROM payments_raw WHERE covered_recipient_profile_id IS NOT NULL "
        "GROUP BY covered_recipient_profile_id), "
        "cap AS (SELECT quantile_cont(v, 0.99) AS c FROM v0), vv AS (SELECT least(v, (SELECT c FROM cap)) AS v FROM v0)",
        "'activity' AS target", "SELECT min(v) FROM vv", "SELECT c FROM cap") + ")")

LOG_AMOUNT_HISTOGRAM_SQL = (
    "SELECT * FROM (" + _with_parsed(_hist_sql(
        "vv AS (SELECT ln(1 + amount::DOUBLE) AS v FROM parsed WHERE amount IS NOT NULL AND amount > -1)",
        "true AS log", "SELECT min(v) FROM vv", "SELECT max(v) FROM vv")) + ")\nUNION ALL\nSELECT * FROM (" +
    _with_parsed(_hist_sql(
        "vv AS (SELECT amount::DOUBLE AS v FROM parsed WHERE amount IS NOT NULL)",
        "false AS log", "SELECT min(v) FROM vv", "SELECT max(v) FROM vv")) + ")")

AMOUNT_DENSITY_SQL = _with_parsed("""
xs AS (SELECT ln(1 + amount::DOUBLE) AS x FROM parsed WHERE amount IS NOT NULL AND amount > -1),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM xs),
p AS (SELECT n, s, s * power(n, -0.2) AS h, lo - 3 * s * power(n, -0.2) AS start,
             (hi + 3 * s * power(n, -0.2) - (lo - 3 * s * power(n, -0.2))) / 199 AS step FROM st),
g AS (SELECT r.k::INTEGER + 1 AS point, p.start + r.k * p.step AS gx FROM range(0, 200) r(k), p),
d AS (SELECT x, count(*) AS c FROM xs GROUP BY x)
SELECT g.point, g.gx AS x,
       CASE WHEN p.n >= 2 AND p.s > 0 THEN
            (SELECT sum(d.c * exp(-0.5 * power((g.gx - d.x) / p.h, 2))) FROM d) / (p.n * p.h * sqrt(2 * pi())) END AS density
FROM g, p
""")

_LEAF = "nullif(" + LEAF_EXPR + ", '')"

CROSSTAB_SQL = f"""
WITH d AS (SELECT {NAME_EXPR} AS m, {_LEAF} AS l FROM payments_raw),
tm AS (SELECT m FROM d WHERE m IS NOT NULL GROUP BY m ORDER BY count(*) DESC, m LIMIT 8),
tl AS (SELECT l FROM d WHERE l IS NOT NULL GROUP BY l ORDER BY count(*) DESC, l LIMIT 8)
SELECT tm.m AS manufacturer, tl.l AS specialty_leaf,
       (SELECT count(*) FROM d WHERE d.m = tm.m AND d.l = tl.l)::BIGINT AS n
FROM tm, tl
"""

NATURE_MIX_SQL = _with_parsed("""
v AS (SELECT nature_of_payment_or_transfer_of_value AS nature, amount FROM parsed
      WHERE nature_of_payment_or_transfer_of_value IS NOT NULL AND amount IS NOT NULL),
per AS (SELECT nature, count(*)::BIGINT AS n, sum(amount) AS total FROM v GROUP BY nature)
SELECT nature, n, total::DECIMAL(28,2) AS total, total::DOUBLE / n AS mean,
       round_even(100.0 * n / (SELECT count(*) FROM v), 1) AS pct_volume,
       round_even(100.0 * total::DOUBLE / (SELECT sum(amount) FROM v)::DOUBLE, 1) AS pct_value
FROM per ORDER BY total DESC, nature LIMIT 8
""")

MONTHLY_ACTIVITY_SQL = _with_parsed("""
v AS (SELECT year AS program_year, month(pay_date)::INTEGER AS month, amount FROM parsed
      WHERE year IS NOT NULL AND pay_date IS NOT NULL)
SELECT program_year, month, count(*)::BIGINT AS n, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total
FROM v GROUP BY program_year, month
""")

PEAK_MONTH_SQL = f"""
SELECT program_year, month, n FROM ({MONTHLY_ACTIVITY_SQL}) ORDER BY n DESC, program_year, month LIMIT 1
"""

ANNUAL_SUMMARY_SQL = _with_parsed("""
a AS (SELECT year AS program_year, count(*)::BIGINT AS n, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total,
             count(DISTINCT covered_recipient_profile_id)::BIGINT AS n_hcps
      FROM parsed WHERE year IS NOT NULL GROUP BY year)
SELECT program_year, n, total, n_hcps, round_even(total::DOUBLE / nullif(n_hcps, 0), 0) AS spend_per_hcp FROM a
""")

YEAR_OVER_YEAR_GROWTH_SQL = f"""
WITH a AS ({ANNUAL_SUMMARY_SQL}),
l AS (SELECT program_year, total, n_hcps, lag(total) OVER (ORDER BY program_year) AS pt,
             lag(n_hcps) OVER (ORDER BY program_year) AS ph, row_number() OVER (ORDER BY program_year) AS i FROM a)
SELECT program_year,
       CASE WHEN pt <> 0 THEN 100.0 * (total::DOUBLE / pt::DOUBLE - 1) END AS spend_change_pct,
       CASE WHEN ph <> 0 THEN 100.0 * (n_hcps::DOUBLE / ph - 1) END AS hcp_change_pct
FROM l WHERE i > 1
"""

_LEAF_RANKS = _with_parsed(f"""
v AS (SELECT {_LEAF} AS specialty_leaf, amount FROM parsed),
per AS (SELECT specialty_leaf, count(*)::BIGINT AS n, sum(amount)::DECIMAL(28,2) AS total FROM v
        WHERE amount IS NOT NULL AND specialty_leaf IS NOT NULL GROUP BY specialty_leaf),
r AS (SELECT specialty_leaf, n, total, rank() OVER (ORDER BY n DESC)::INTEGER AS rank_volume,
             rank() OVER (ORDER BY total DESC)::INTEGER AS rank_value FROM per)
""")

SPECIALTY_VOLUME_VALUE_RANKS_SQL = _LEAF_RANKS + """
SELECT specialty_leaf, n, total, rank_volume, rank_value FROM r ORDER BY total DESC, specialty_leaf LIMIT 10
"""

HIGH_UNIT_VALUE_SPECIALTIES_SQL = _LEAF_RANKS + """
SELECT specialty_leaf, rank_value, rank_volume, total FROM r WHERE rank_value < rank_volume
ORDER BY rank_value, specialty_leaf LIMIT 5
"""

HCP_LORENZ_CURVE_SQL = _with_parsed("""
t AS (SELECT covered_recipient_profile_id, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total FROM parsed
      WHERE covered_recipient_profile_id IS NOT NULL GROUP BY 1),
r AS (SELECT covered_recipient_profile_id, total,
             row_number() OVER (ORDER BY total DESC, covered_recipient_profile_id) AS rank,
             sum(total) OVER (ORDER BY total DESC, covered_recipient_profile_id ROWS UNBOUNDED PRECEDING) AS cum,
             sum(total) OVER () AS grand, count(*) OVER () AS n FROM t)
SELECT covered_recipient_profile_id, total, rank::BIGINT AS rank,
       CASE WHEN grand <> 0 THEN cum::DOUBLE / grand::DOUBLE ELSE 0.0 END AS cum_share,
       rank::DOUBLE / n AS entity_share FROM r
""")

PARETO_SHARE_SQL = f"""
SELECT 100.0 * count(*) FILTER (WHERE cum_share <= 0.80) / count(*) AS pct_entities FROM ({HCP_LORENZ_CURVE_SQL})
"""

TOP_DECILE_VALUE_SHARE_SQL = f"""
WITH c AS ({HCP_LORENZ_CURVE_SQL}),
k AS (SELECT floor(0.10 * count(*))::BIGINT AS k, sum(total) AS grand FROM c)
SELECT k.k, CASE WHEN k.k > 0 AND k.grand <> 0
                 THEN 100.0 * (SELECT coalesce(sum(total), 0) FROM c WHERE rank <= k.k)::DOUBLE / k.grand::DOUBLE
                 ELSE 0.0 END AS pct_value FROM k
"""

MANUFACTURER_MARKET_SHARE_SQL = _with_parsed(f"""
per AS (SELECT {NAME_EXPR} AS manufacturer, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total FROM parsed
        WHERE applicable_manufacturer_or_applicable_gpo_making_payment_name IS NOT NULL GROUP BY 1)
SELECT manufacturer, total, round_even(100.0 * total::DOUBLE / (SELECT sum(total) FROM per)::DOUBLE, 1) AS pct,
       row_number() OVER (ORDER BY total DESC, manufacturer)::INTEGER AS rank
FROM per ORDER BY total DESC, manufacturer LIMIT 10
""")

TOP_MANUFACTURER_CONCENTRATION_SQL = f"""
WITH s AS ({MANUFACTURER_MARKET_SHARE_SQL})
SELECT n::INTEGER AS n, coalesce((SELECT sum(pct) FROM s WHERE rank <= n), 0.0) AS share FROM (VALUES (5), (10)) t(n)
"""

YEAR_COHORT_SQL = _with_clean("""
x AS (SELECT 1)
SELECT DISTINCT covered_recipient_profile_id FROM clean_payments WHERE program_year = 2022
""")

COHORT_RETENTION_SQL = _with_clean("""
p AS (SELECT covered_recipient_profile_id, bool_or(program_year = 2022) AS a, bool_or(program_year = 2023) AS b
      FROM clean_payments WHERE program_year IN (2022, 2023) GROUP BY 1)
SELECT count(*) FILTER (WHERE a)::BIGINT AS cohort_size, count(*) FILTER (WHERE b)::BIGINT AS next_size,
       count(*) FILTER (WHERE a AND b)::BIGINT AS retained, count(*) FILTER (WHERE a AND NOT b)::BIGINT AS lost,
       count(*) FILTER (WHERE b AND NOT a)::BIGINT AS new,
       coalesce(count(*) FILTER (WHERE a AND b)::DOUBLE / nullif(count(*) FILTER (WHERE a), 0), 0.0) AS retention_rate
FROM p
""")

LOST_HCPS_SQL = _with_clean("""
p AS (SELECT covered_recipient_profile_id, bool_or(program_year = 2022) AS a, bool_or(program_year = 2023) AS b,
             count(*) FILTER (WHERE program_year = 2022)::BIGINT AS n_payments,
             coalesce(sum(total_amount_of_payment_usdollars) FILTER (WHERE program_year = 2022), 0)::DECIMAL(28,2) AS total_amount
      FROM clean_payments WHERE program_year IN (2022, 2023) GROUP BY 1)
SELECT covered_recipient_profile_id, n_payments, total_amount FROM p WHERE a AND NOT b
""")

EXCLUSIVITY_RETENTION_SQL = _with_clean("""
p AS (SELECT covered_recipient_profile_id, bool_or(program_year = 2023) AS b,
             count(DISTINCT applicable_manufacturer_or_applicable_gpo_making_payment_name) FILTER (WHERE program_year = 2022) AS k
      FROM clean_payments WHERE program_year IN (2022, 2023) GROUP BY 1
      HAVING bool_or(program_year = 2022)),
g AS (SELECT CASE WHEN k = 1 THEN 'single' ELSE 'multiple' END AS "group", count(*)::BIGINT AS n_hcps,
             count(*) FILTER (WHERE b)::BIGINT AS n_retained FROM p GROUP BY 1)
SELECT "group", n_hcps, round_even(100.0 * n_hcps / (SELECT count(*) FROM p), 1) AS pct_of_cohort, n_retained,
       n_retained::DOUBLE / n_hcps AS retention_rate FROM g
""")

SPEND_DROP_CHURN_SQL = _with_clean("""
p AS (SELECT covered_recipient_profile_id,
             coalesce(sum(total_amount_of_payment_usdollars) FILTER (WHERE program_year = 2022), 0)::DECIMAL(28,2) AS spend_n,
             coalesce(sum(total_amount_of_payment_usdollars) FILTER (WHERE program_year = 2023), 0)::DECIMAL(28,2) AS spend_n1
      FROM clean_payments WHERE program_year IN (2022, 2023) GROUP BY 1 HAVING bool_or(program_year = 2022))
SELECT covered_recipient_profile_id, spend_n, spend_n1,
       CASE WHEN spend_n <> 0 THEN 100.0 * (spend_n1::DOUBLE / spend_n::DOUBLE - 1) END AS change_pct,
       (spend_n > 0 AND spend_n1 < 0.5 * spend_n) AS at_risk FROM p
""")

INACTIVITY_CHURN_SQL = _with_clean(f"""
d AS (SELECT DISTINCT covered_recipient_profile_id, {DATE_EXPR} AS d FROM clean_payments),
g AS (SELECT covered_recipient_profile_id, d, d + INTERVAL 6 MONTH AS due,
             coalesce(lead(d) OVER (PARTITION BY covered_recipient_profile_id ORDER BY d), DATE '2023-12-31') AS nxt
      FROM d WHERE d IS NOT NULL)
SELECT covered_recipient_profile_id, min(d) AS first_payment, max(d) AS last_payment,
       min(d) FILTER (WHERE nxt >= due) IS NOT NULL AS churned,
       CAST(min(d) FILTER (WHERE nxt >= due) + INTERVAL 6 MONTH AS DATE) AS churn_date
FROM g GROUP BY 1
""")

APPROX_DISTINCT_HCPS_EXACT_SQL = _with_clean("""
x AS (SELECT 1)
SELECT program_year, nature_of_payment_or_transfer_of_value AS nature,
       count(DISTINCT covered_recipient_profile_id)::BIGINT AS approx_hcps
FROM clean_payments WHERE program_year IS NOT NULL AND nature_of_payment_or_transfer_of_value IS NOT NULL
GROUP BY 1, 2
""")

DUPLICATE_ROWS_SQL = """
SELECT *, count(*) OVER (PARTITION BY covered_recipient_profile_id, covered_recipient_type, recipient_state,
       covered_recipient_specialty_1, applicable_manufacturer_or_applicable_gpo_making_payment_name,
       total_amount_of_payment_usdollars, nature_of_payment_or_transfer_of_value, program_year, date_of_payment)::BIGINT
       AS n_copies
FROM payments_raw QUALIFY n_copies > 1
"""


def _script_clean_sql(source: str) -> str:
    return f"""
SELECT covered_recipient_profile_id, covered_recipient_type, recipient_state, covered_recipient_specialty_1,
       {NAME_EXPR} AS applicable_manufacturer_or_applicable_gpo_making_payment_name,
       {AMOUNT_EXPR} AS total_amount_of_payment_usdollars,
       nature_of_payment_or_transfer_of_value,
       {YEAR_EXPR} AS program_year,
       {ROOT_EXPR} AS specialty
FROM (SELECT DISTINCT covered_recipient_profile_id, covered_recipient_type, recipient_state,
             covered_recipient_specialty_1, applicable_manufacturer_or_applicable_gpo_making_payment_name,
             total_amount_of_payment_usdollars, nature_of_payment_or_transfer_of_value, program_year
      FROM {source})
WHERE covered_recipient_profile_id IS NOT NULL AND length(covered_recipient_profile_id) > 0
"""


# Cleaned payments, scripted order: eight columns, dedupe first, then typing and the id filter.
CLEAN_PAYMENTS_SCRIPT_ORDER_SQL = _script_clean_sql("payments_raw")

# Profiles of the single-state refresh: one state, scripted cleaning, the two program years.
PREPARE_RETENTION_DATASET_SQL = _features_sql(
    "SELECT * FROM (" + _script_clean_sql("(SELECT * FROM payments_raw WHERE recipient_state = 'WV')")
    + ") WHERE program_year IN (2022, 2023)")

COMPETITOR_OVERLAP_SQL = _with_clean("""
p AS (SELECT DISTINCT covered_recipient_profile_id AS id, applicable_manufacturer_or_applicable_gpo_making_payment_name AS m
      FROM clean_payments WHERE m <> ''),
n AS (SELECT m, count(*) AS n FROM p GROUP BY m),
s AS (SELECT a.m AS a, b.m AS b, count(*) AS n_shared FROM p a JOIN p b ON a.id = b.id AND a.m < b.m GROUP BY a.m, b.m)
SELECT a AS manufacturer_a, b AS manufacturer_b, n_shared, x.n AS n_a, y.n AS n_b, n_shared::DOUBLE / (x.n + y.n - n_shared) AS overlap
FROM s JOIN n x ON x.m = a JOIN n y ON y.m = b
""")

ENGAGEMENT_SURVIVAL_SQL = _with_clean(f"""
r AS (SELECT covered_recipient_profile_id AS id, specialty, {DATE_EXPR} AS d FROM clean_payments WHERE d <= DATE '2023-12-31'),
g AS (SELECT id, d, d + INTERVAL 6 MONTH AS due, coalesce(lead(d) OVER (PARTITION BY id ORDER BY d), DATE '2023-12-31') AS nxt
      FROM (SELECT DISTINCT id, d FROM r)),
c AS (SELECT id, min(d) AS f, min(due) FILTER (WHERE nxt >= due) AS gone FROM g GROUP BY id),
m AS (SELECT id, specialty FROM r GROUP BY id, specialty
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, specialty) = 1),
t AS (SELECT specialty, gone IS NOT NULL AS lost, datediff('month', f, coalesce(gone, DATE '2023-12-31')::DATE) AS t FROM c JOIN m USING (id)),
k AS (SELECT specialty, unnest(range(0, max(t) + 1)) AS k FROM t GROUP BY specialty),
q AS (SELECT specialty, k, count(*) FILTER (WHERE t >= k) AS n_at_risk, count(*) FILTER (WHERE t = k AND lost) AS n_lost
      FROM k JOIN t USING (specialty) GROUP BY specialty, k)
SELECT specialty, k::INTEGER AS month, n_at_risk, n_lost,
       list_product(list(1 - n_lost::DOUBLE / n_at_risk) OVER (PARTITION BY specialty ORDER BY k)) AS survival
FROM q
""")


def _profile_drift_sql() -> str:
    # the profiles of 2023 by the same query, one year on
    later = HCP_FEATURES_SQL.replace("2023", "2024").replace("2022", "2023")
    numeric = ["n_payments", "total_amount", "mean_amount", "median_amount", "n_manufacturers", "n_natures",
               "share_food", "share_travel", "share_consulting", "share_speaker", "share_education"]
    parts = [f"""
SELECT '{c}' AS feature, (SELECT avg({c}::DOUBLE) FROM a) AS mean_fit, (SELECT avg({c}::DOUBLE) FROM b) AS mean_new,
       (SELECT max(abs(x - y)) FROM (
           SELECT sum(p) OVER w AS x, sum(q) OVER w AS y FROM (
               SELECT round({c}::DOUBLE, 6) AS v, sum(n) FILTER (WHERE NOT late) OVER () AS n0, sum(n) FILTER (WHERE late) OVER () AS n1,
                      CASE WHEN late THEN 0 ELSE n / n0 END AS p, CASE WHEN late THEN n / n1 ELSE 0 END AS q
               FROM (SELECT {c}, false AS late, 1 AS n FROM a UNION ALL SELECT {c}, true, 1 FROM b) WHERE {c} IS NOT NULL)
           WHERE n0 > 0 AND n1 > 0 WINDOW w AS (ORDER BY v RANGE UNBOUNDED PRECEDING))) AS drift""" for c in numeric]
    parts.append("""
SELECT 'specialty', NULL, NULL, (SELECT sum(abs(coalesce(x.s, 0) - coalesce(y.s, 0))) / 2
    FROM (SELECT specialty, count(*) / (SELECT count(*) FROM a) AS s FROM a GROUP BY specialty) x
    FULL JOIN (SELECT specialty, count(*) / (SELECT count(*) FROM b) AS s FROM b GROUP BY specialty) y USING (specialty)
    WHERE (SELECT count(*) FROM a) > 0 AND (SELECT count(*) FROM b) > 0)""")
    return f"WITH a AS MATERIALIZED ({HCP_FEATURES_SQL}), b AS MATERIALIZED ({later})" + " UNION ALL ".join(parts)


PROFILE_DRIFT_SQL = _profile_drift_sql()
