WITH d AS (SELECT DISTINCT ON (date, sku) date, sku, subcategory, sales_count, return_count FROM daily_sales), yy AS (SELECT subcategory AS series, date AS ds, sum(sales_count - return_count) AS y FROM d GROUP BY 1, 2), span AS (SELECT series, min(ds) AS lo, max(ds) AS hi FROM yy GROUP BY 1), cal AS (SELECT series, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS ds FROM span), s AS (SELECT cal.series, cal.ds, coalesce(yy.y, 0) AS y FROM cal LEFT JOIN yy USING (series, ds)), x AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY ds) - 1 AS i,
                 count(*) OVER (PARTITION BY series) AS n FROM s)
SELECT series, ds, y, CASE WHEN i >= n - 48 THEN 'test' ELSE 'train' END AS role,
       CASE WHEN i >= n - 48 THEN CAST(i - (n - 48) + 1 AS INTEGER) END AS step
FROM x WHERE n > 48
