WITH features AS (
  SELECT CASE WHEN application_date >= DATE '2024-10-01' THEN CAST(date_trunc('month', application_date) AS DATE) END AS month,
    CAST(floor(score / 50) * 50 AS INTEGER) AS score, COLUMNS('^rule_[0-9]+$')
  FROM applications
), long AS (
  FROM features UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE month)))
), counts AS (
  SELECT month, feature, value, count(*) AS n FROM long GROUP BY ALL
), shares AS (
  SELECT month, feature, value, n / sum(n) OVER (PARTITION BY month, feature) AS share, sum(n) OVER (PARTITION BY month, feature) AS total FROM counts
), months AS (
  SELECT DISTINCT feature, month, total FROM shares WHERE month IS NOT NULL
), found AS (
  SELECT feature, value FROM shares WHERE month IS NULL
), all_values AS (
  SELECT m.feature, m.month, m.total, f.value FROM months m JOIN found f USING (feature)
  UNION SELECT feature, month, total, value FROM shares WHERE month IS NOT NULL
), pairs AS (
  SELECT a.feature, a.month, a.total, coalesce(b.share, 0.000001) AS b, coalesce(m.share, 0.000001) AS m
  FROM all_values a
  LEFT JOIN shares b ON b.month IS NULL AND b.feature = a.feature AND b.value IS NOT DISTINCT FROM a.value
  LEFT JOIN shares m ON m.month = a.month AND m.feature = a.feature AND m.value IS NOT DISTINCT FROM a.value
)
SELECT feature, month, CAST(total AS BIGINT) AS applications, sum((m - b) * ln(m / b)) AS psi,
  sum((m - b) * ln(m / b)) > 0.2 AND total >= 100 AS drifted
FROM pairs GROUP BY feature, month, total
