WITH d AS (SELECT DISTINCT ON (date, sku) date, sku, subcategory, sales_count, return_count FROM daily_sales),
y AS (SELECT subcategory AS series, date AS ds, sum(sales_count - return_count) AS y FROM d GROUP BY 1, 2),
span AS (SELECT series, min(ds) AS lo, max(ds) AS hi FROM y GROUP BY 1),
cal AS (SELECT series, CAST(unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS ds FROM span)
SELECT cal.series, cal.ds, coalesce(y.y, 0) AS y FROM cal LEFT JOIN y USING (series, ds)
