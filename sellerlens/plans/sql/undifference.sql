WITH d AS (SELECT DISTINCT ON (date, sku) date, sku, subcategory, sales_count, return_count FROM daily_sales), yy AS (SELECT subcategory AS series, date AS ds, sum(sales_count - return_count) AS y FROM d GROUP BY 1, 2), span AS (SELECT series, min(ds) AS lo, max(ds) AS hi FROM yy GROUP BY 1), cal AS (SELECT series, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS ds FROM span), s AS (SELECT cal.series, cal.ds, coalesce(yy.y, 0) AS y FROM cal LEFT JOIN yy USING (series, ds)), f AS (SELECT series, arg_min(y, ds) AS base FROM s GROUP BY 1),
x AS (SELECT series, ds, y - lag(y) OVER (PARTITION BY series ORDER BY ds) AS dy FROM s)
SELECT x.series, x.ds, CAST(f.base + sum(dy) OVER (PARTITION BY x.series ORDER BY x.ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS level
FROM x JOIN f USING (series) WHERE dy IS NOT NULL
