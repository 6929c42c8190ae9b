WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-05-19', INTERVAL 1 DAY) t(d))
SELECT day, (SELECT max(week_start) FROM weekly_fees WHERE week_start <= day) AS fee_week_start FROM days
