"""Reference SQL (DuckDB dialect) for the view, the demo questions, SQL extraction and the guard."""

from paylens.operators.reference_sql import CLEAN_PAYMENTS_SQL, _strip

SEMANTIC_VIEW_SQL = f"""
SELECT covered_recipient_profile_id AS professionnel_id, recipient_state AS etat, specialty AS specialite,
       applicable_manufacturer_or_applicable_gpo_making_payment_name AS laboratoire,
       total_amount_of_payment_usdollars AS montant, nature_of_payment_or_transfer_of_value AS nature,
       program_year AS annee
FROM ({CLEAN_PAYMENTS_SQL})
"""

DISTINCT_HCPS_IN_YEAR_SQL = f"""
SELECT 2023::INTEGER AS year, count(DISTINCT professionnel_id)::BIGINT AS n_hcps
FROM ({SEMANTIC_VIEW_SQL}) WHERE annee = 2023
"""


def _top_sql(where: str) -> str:
    return f"""
SELECT laboratoire, sum(montant)::DECIMAL(28,2) AS total,
       row_number() OVER (ORDER BY sum(montant) DESC, laboratoire)::INTEGER AS rank
FROM ({SEMANTIC_VIEW_SQL}) WHERE laboratoire IS NOT NULL {where}
GROUP BY laboratoire ORDER BY total DESC, laboratoire LIMIT 5
"""


TOP_MANUFACTURERS_BY_SPEND_SQL = _top_sql("")
TOP_MANUFACTURERS_FOOD_SPEND_SQL = _top_sql("AND nature = 'Food and Beverage'")

EXTRACT_SQL_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM completions WHERE kind = 'sql'),
t1 AS (SELECT question_id, attempt, regexp_replace(completion, '```(sql)?', '', 'gi') AS t FROM c),
t2 AS (SELECT question_id, attempt, regexp_replace(t, '^[` \\n]+|[` \\n]+$', '', 'g') AS t FROM t1),
t3 AS (SELECT question_id, attempt,
              CASE WHEN regexp_matches(t, '(?is)\\bselect\\b') THEN regexp_extract(t, '(?is)\\bselect\\b.*', 0) ELSE t END AS t
       FROM t2),
t4 AS (SELECT question_id, attempt, string_split_regex(t, ';|```|\\n\\s*\\n')[1] AS t FROM t3)
SELECT question_id, attempt, {_strip('t')} AS sql FROM t4
"""

SQL_GUARD_SQL = f"""
WITH e AS ({EXTRACT_SQL_SQL}),
l AS (SELECT question_id, attempt, sql, lower({_strip('sql')}) AS s FROM e)
SELECT question_id, attempt,
       coalesce(starts_with(s, 'select') AND NOT contains(sql, ';')
                AND NOT contains(' ' || s || ' ', 'drop ') AND NOT contains(' ' || s || ' ', 'delete ')
                AND NOT contains(' ' || s || ' ', 'update ') AND NOT contains(' ' || s || ' ', 'insert ')
                AND NOT contains(' ' || s || ' ', 'alter ') AND NOT contains(' ' || s || ' ', 'pragma'), false) AS safe
FROM l
"""
