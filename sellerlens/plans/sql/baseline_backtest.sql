WITH d AS (SELECT DISTINCT ON (date, sku) date, sku, subcategory, sales_count, return_count FROM daily_sales), yy AS (SELECT subcategory AS series, date AS ds, sum(sales_count - return_count) AS y FROM d GROUP BY 1, 2), span AS (SELECT series, min(ds) AS lo, max(ds) AS hi FROM yy GROUP BY 1), cal AS (SELECT series, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS ds FROM span), s AS (SELECT cal.series, cal.ds, coalesce(yy.y, 0) AS y FROM cal LEFT JOIN yy USING (series, ds)),
x AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY ds) - 1 AS i, count(*) OVER (PARTITION BY series) AS n FROM s),
sp AS (SELECT series, ds, y, CASE WHEN i >= n - 48 THEN 'test' ELSE 'train' END AS role,
              CASE WHEN i >= n - 48 THEN i - (n - 48) + 1 END AS step FROM x WHERE n > 48),
tr AS (SELECT series, ds, y, row_number() OVER (PARTITION BY series ORDER BY ds) - 1 AS i, count(*) OVER (PARTITION BY series) AS n,
              row_number() OVER (PARTITION BY series ORDER BY ds DESC) AS rd FROM sp WHERE role = 'train'),
naive AS (SELECT series, 'naive' AS model, CAST(arg_max(y, ds) AS DOUBLE) AS yhat FROM tr GROUP BY 1),
mean_ AS (SELECT series, 'mean' AS model, avg(y) FILTER (WHERE rd <= 48) AS yhat FROM tr GROUP BY 1),
test AS (SELECT series, step, CAST(y AS DOUBLE) AS y FROM sp WHERE role = 'test'),
fc AS (SELECT t.series, f.model, t.step, t.y, f.yhat FROM test t JOIN (SELECT * FROM naive UNION ALL SELECT * FROM mean_) f USING (series)
       UNION ALL
       SELECT t.series, 'seasonal', t.step, t.y, CAST(tr.y AS DOUBLE) FROM test t JOIN tr ON tr.series = t.series
       WHERE tr.n >= 24 AND tr.i = tr.n - 24 + (t.step - 1) % 24)
SELECT series, model, count(*) AS n, avg(abs(y - yhat)) AS mae, sqrt(avg(abs(y - yhat))) AS rmae,
  100 * avg(abs(y - yhat) / abs(y)) FILTER (WHERE y <> 0) AS mape, count(*) FILTER (WHERE y = 0) AS zero_actuals,
  100 * avg(abs(y - yhat) / abs(yhat)) FILTER (WHERE yhat <> 0) AS mape_on_forecast
FROM fc GROUP BY 1, 2
