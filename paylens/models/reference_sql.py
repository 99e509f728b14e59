"""Reference SQL (DuckDB dialect) for the score metrics, over the view ``retention_scores``."""

_USABLE = "SELECT DISTINCT * FROM retention_scores"
_ROWS = f"SELECT * FROM ({_USABLE}) WHERE label IS NOT NULL AND score IS NOT NULL"

ROC_AUC_BY_GROUP_SQL = f"""
WITH r AS ({_ROWS}),
g AS (SELECT 'ALL' AS grp, label, score FROM r UNION ALL SELECT specialty, label, score FROM r WHERE specialty IS NOT NULL),
c AS (SELECT grp, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM g GROUP BY grp, score),
w AS (SELECT grp, pos, neg, sum(neg) OVER (PARTITION BY grp ORDER BY score ROWS UNBOUNDED PRECEDING) - neg AS below FROM c)
SELECT grp AS "group", (sum(pos) + sum(neg))::BIGINT AS n, sum(pos)::BIGINT AS n_pos,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM w GROUP BY grp
"""

AVERAGE_PRECISION_SQL = f"""
WITH r AS ({_ROWS}),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM r GROUP BY score),
w AS (SELECT pos, neg, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(pos + neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS sel FROM c)
SELECT coalesce(sum(pos + neg), 0)::BIGINT AS n, coalesce(sum(pos), 0)::BIGINT AS n_pos,
       CASE WHEN sum(pos + neg) > 0 THEN sum(pos)::DOUBLE / sum(pos + neg) END AS prevalence,
       CASE WHEN sum(pos) > 0 THEN sum(pos * tp::DOUBLE / sel) / sum(pos) END AS average_precision FROM w
"""

ROC_CURVE_SQL = f"""
WITH r AS ({_ROWS}),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM r GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c),
w AS (SELECT score, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp FROM c)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT score, fp::DOUBLE / nullif(t.n, 0), tp::DOUBLE / nullif(t.p, 0) FROM w, t
"""

PR_CURVE_SQL = f"""
WITH r AS ({_ROWS}),
c AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM r GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(pos + neg) AS n FROM c),
w AS (SELECT score, sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
             sum(pos + neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS sel FROM c)
SELECT score AS threshold, sel::BIGINT AS n_selected, tp::DOUBLE / sel AS precision,
       tp::DOUBLE / nullif(t.p, 0) AS recall, t.p::DOUBLE / nullif(t.n, 0) AS prevalence FROM w, t
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH r AS ({_ROWS}),
m AS (SELECT count(*) FILTER (WHERE label = 0 AND score < 0.5) AS c00, count(*) FILTER (WHERE label = 0 AND score >= 0.5) AS c01,
             count(*) FILTER (WHERE label = 1 AND score < 0.5) AS c10, count(*) FILTER (WHERE label = 1 AND score >= 0.5) AS c11 FROM r),
k AS (SELECT '0' AS row, coalesce(c00::DOUBLE / nullif(c00 + c10, 0), 0) AS p, coalesce(c00::DOUBLE / nullif(c00 + c01, 0), 0) AS rc,
             (c00 + c01) AS s FROM m
      UNION ALL
      SELECT '1', coalesce(c11::DOUBLE / nullif(c11 + c01, 0), 0), coalesce(c11::DOUBLE / nullif(c11 + c10, 0), 0), (c11 + c10) FROM m),
f AS (SELECT row, p, rc, coalesce(2 * p * rc / nullif(p + rc, 0), 0) AS f1, s FROM k),
n AS (SELECT c00 + c01 + c10 + c11 AS n, coalesce((c00 + c11)::DOUBLE / nullif(c00 + c01 + c10 + c11, 0), 0) AS acc FROM m)
SELECT row, p AS precision, rc AS recall, f1, s::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n::BIGINT FROM n
UNION ALL SELECT 'macro avg', avg(p), avg(rc), avg(f1), (SELECT n FROM n)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', coalesce(sum(p * s) / nullif(sum(s), 0), 0), coalesce(sum(rc * s) / nullif(sum(s), 0), 0),
                 coalesce(sum(f1 * s) / nullif(sum(s), 0), 0), (SELECT n FROM n)::BIGINT FROM f
UNION ALL SELECT 'cm_0_0', NULL, NULL, NULL, c00::BIGINT FROM m
UNION ALL SELECT 'cm_0_1', NULL, NULL, NULL, c01::BIGINT FROM m
UNION ALL SELECT 'cm_1_0', NULL, NULL, NULL, c10::BIGINT FROM m
UNION ALL SELECT 'cm_1_1', NULL, NULL, NULL, c11::BIGINT FROM m
"""

MAJORITY_BASELINE_SQL = f"""
WITH r AS ({_ROWS}),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS p FROM r)
SELECT (CASE WHEN 2 * p >= n THEN 1 ELSE 0 END)::INTEGER AS majority_class,
       (CASE WHEN 2 * p >= n THEN p ELSE n - p END)::DOUBLE / n AS accuracy, 0.5::DOUBLE AS auc, n::BIGINT AS n FROM a
"""

FAIRNESS_BY_SPECIALTY_SQL = f"""
WITH r AS ({_ROWS}),
top AS (SELECT specialty FROM r WHERE specialty IS NOT NULL GROUP BY specialty ORDER BY count(*) DESC, specialty LIMIT 6),
c AS (SELECT specialty, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM r WHERE specialty IN (SELECT specialty FROM top) GROUP BY specialty, score),
w AS (SELECT specialty, pos, neg, sum(neg) OVER (PARTITION BY specialty ORDER BY score ROWS UNBOUNDED PRECEDING) - neg AS below FROM c),
g AS (SELECT specialty, sum(pos + neg) AS n, sum(pos) AS p, sum(neg) AS q, sum(pos * (below + 0.5 * neg)) AS u FROM w GROUP BY specialty)
SELECT specialty, n::BIGINT AS n, p::DOUBLE / n AS retention, u / (p::DOUBLE * q) AS auc
FROM g WHERE n >= 50 AND p > 0 AND q > 0
"""

FLAG_LOW_CONFIDENCE_SQL = f"""
WITH r AS ({_ROWS}), f AS ({FAIRNESS_BY_SPECIALTY_SQL})
SELECT r.profile_id, r.specialty, r.score, f.auc < 0.70 AS low_confidence
FROM r LEFT JOIN f ON r.specialty = f.specialty
"""
