WITH d AS (SELECT DISTINCT ON (date, sku) date, sku, subcategory, sales_count, return_count FROM daily_sales), yy AS (SELECT subcategory AS series, date AS ds, sum(sales_count - return_count) AS y FROM d GROUP BY 1, 2), span AS (SELECT series, min(ds) AS lo, max(ds) AS hi FROM yy GROUP BY 1), cal AS (SELECT series, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS ds FROM span), s AS (SELECT cal.series, cal.ds, coalesce(yy.y, 0) AS y FROM cal LEFT JOIN yy USING (series, ds)),
x AS (SELECT series, ds, y - lag(y) OVER (PARTITION BY series ORDER BY ds) AS dy FROM s),
dd AS (SELECT series, ds, dy FROM x WHERE dy IS NOT NULL),
c AS (SELECT series, ds, dy - avg(dy) OVER (PARTITION BY series) AS xc FROM dd),
cl AS (SELECT *, lag(xc, 1) OVER (PARTITION BY series ORDER BY ds) AS l1, lag(xc, 2) OVER (PARTITION BY series ORDER BY ds) AS l2, lag(xc, 3) OVER (PARTITION BY series ORDER BY ds) AS l3, lag(xc, 4) OVER (PARTITION BY series ORDER BY ds) AS l4, lag(xc, 5) OVER (PARTITION BY series ORDER BY ds) AS l5, lag(xc, 6) OVER (PARTITION BY series ORDER BY ds) AS l6, lag(xc, 7) OVER (PARTITION BY series ORDER BY ds) AS l7, lag(xc, 8) OVER (PARTITION BY series ORDER BY ds) AS l8, lag(xc, 9) OVER (PARTITION BY series ORDER BY ds) AS l9, lag(xc, 10) OVER (PARTITION BY series ORDER BY ds) AS l10 FROM c),
a AS (SELECT series, count(*) AS n, sum(xc * xc) AS den,
  sum(xc * l1) AS s1,
  sum(xc * l2) AS s2,
  sum(xc * l3) AS s3,
  sum(xc * l4) AS s4,
  sum(xc * l5) AS s5,
  sum(xc * l6) AS s6,
  sum(xc * l7) AS s7,
  sum(xc * l8) AS s8,
  sum(xc * l9) AS s9,
  sum(xc * l10) AS s10
  FROM cl GROUP BY 1),
u AS (SELECT series, n, den, 0 AS lag, 1.0 AS r FROM a
  UNION ALL SELECT series, n, den, 1, s1 / den FROM a
  UNION ALL SELECT series, n, den, 2, s2 / den FROM a
  UNION ALL SELECT series, n, den, 3, s3 / den FROM a
  UNION ALL SELECT series, n, den, 4, s4 / den FROM a
  UNION ALL SELECT series, n, den, 5, s5 / den FROM a
  UNION ALL SELECT series, n, den, 6, s6 / den FROM a
  UNION ALL SELECT series, n, den, 7, s7 / den FROM a
  UNION ALL SELECT series, n, den, 8, s8 / den FROM a
  UNION ALL SELECT series, n, den, 9, s9 / den FROM a
  UNION ALL SELECT series, n, den, 10, s10 / den FROM a),
v AS (SELECT series, n, lag, CASE WHEN den > 0 THEN r END AS acf FROM u WHERE lag <= n - 1)
SELECT series, CAST(lag AS INTEGER) AS lag, acf,
  CASE WHEN acf IS NULL THEN NULL WHEN lag = 0 THEN 0.0 ELSE 1.959964 * sqrt((1 + 2 * coalesce(sum(CASE WHEN lag >= 1 THEN acf * acf END)
       OVER (PARTITION BY series ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) / n) END AS band
FROM v
