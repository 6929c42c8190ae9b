WITH lines AS (
  SELECT 'WB' AS channel, rrd_id AS id, date_sales AS day, coalesce(sales_spp - return_spp, 0) AS amount FROM wb_finance
  UNION ALL SELECT 'OZ', operation_id, accrual_date, coalesce(amount, 0) FROM oz_ledger
), seen AS (SELECT *, row_number() OVER (PARTITION BY channel, id ORDER BY day) = 1 AS landed FROM lines)
SELECT channel, CAST(date_trunc('month', day) AS DATE) AS month, count(*) FILTER (landed) AS lines, count(*) FILTER (NOT landed) AS copies,
  coalesce(sum(amount) FILTER (landed), 0) AS amount, coalesce(sum(amount) FILTER (NOT landed), 0) AS copied_amount
FROM seen GROUP BY 1, 2
