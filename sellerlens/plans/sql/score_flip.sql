WITH b AS (SELECT * FROM applications a LEFT JOIN loan_outcomes o ON a.application_id = o.id WHERE o.ext_score IS NOT NULL),
m AS (SELECT max(score) AS mx, min(score) AS mn FROM b)
SELECT application_id, score, ext_score, CAST(mx + mn - score AS INTEGER) AS score_flipped,
  CAST(floor(ext_score / 100) * 100 AS INTEGER) AS ext_band,
  CAST(floor((mx + mn - score) / 100.0) * 100 AS INTEGER) AS flipped_band
FROM b, m
