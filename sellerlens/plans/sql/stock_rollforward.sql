WITH d AS (SELECT DISTINCT ON (sku, date) sku, date, stock, orders, sales_count, return_count FROM daily_sales),
x AS (SELECT sku, date, sum(CASE WHEN rn = 1 THEN stock ELSE orders - sales_count + return_count END)
        OVER (PARTITION BY sku ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
      FROM (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY date) AS rn FROM d))
SELECT sku, date, CAST(s - least(0, min(s) OVER (PARTITION BY sku ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS BIGINT) AS balance
FROM x
