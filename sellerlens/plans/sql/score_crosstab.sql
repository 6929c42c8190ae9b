WITH b AS (SELECT * FROM applications a LEFT JOIN loan_outcomes o ON a.application_id = o.id),
f AS (SELECT * FROM b WHERE ext_score IS NOT NULL),
m AS (SELECT max(score) AS mx, min(score) AS mn FROM f),
x AS (SELECT f.*, CAST(floor(ext_score / 100) * 100 AS INTEGER) AS ext_band,
             CAST(floor((mx + mn - score) / 100.0) * 100 AS INTEGER) AS flipped_band FROM f, m)
SELECT 'applications' AS measure, ext_band, flipped_band, CAST(count(id) AS DOUBLE) AS value FROM x
WHERE loan_serial_number IS NOT NULL AND coalesce(status NOT IN ('LoanIssued', 'LoanReturned'), true) GROUP BY 1, 2, 3
UNION ALL
SELECT 'default_rate', ext_band, flipped_band, avg(dpd_20_75) FROM x WHERE loan_serial_number = 0 GROUP BY 1, 2, 3
UNION ALL
SELECT 'ltv', ext_band, flipped_band, avg(ltv_60) FROM x WHERE loan_serial_number = 0 GROUP BY 1, 2, 3
