WITH b AS (SELECT CAST(score AS DOUBLE) AS score, ext_score, CAST(dpd_20_75 AS DOUBLE) AS dpd_20_75
           FROM applications a LEFT JOIN loan_outcomes o ON a.application_id = o.id),
l AS (SELECT 'score' AS k, score AS v, score, ext_score, dpd_20_75 FROM b
      UNION ALL SELECT 'ext_score', ext_score, score, ext_score, dpd_20_75 FROM b
      UNION ALL SELECT 'dpd_20_75', dpd_20_75, score, ext_score, dpd_20_75 FROM b),
pairs AS (SELECT k AS x, 'score' AS y, v, score AS w FROM l UNION ALL SELECT k, 'ext_score', v, ext_score FROM l
          UNION ALL SELECT k, 'dpd_20_75', v, dpd_20_75 FROM l)
SELECT x, y, count(*) FILTER (WHERE v IS NOT NULL AND w IS NOT NULL) AS n,
  CASE WHEN regr_sxx(w, v) > 0 AND regr_syy(w, v) > 0 THEN regr_sxy(w, v) / sqrt(regr_sxx(w, v) * regr_syy(w, v)) END AS corr
FROM pairs GROUP BY x, y
