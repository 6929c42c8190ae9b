WITH r AS (
  SELECT organization_id, sku, coalesce(sum(sales_spp - return_spp), 0) AS revenue_spp,
         coalesce(sum(penalty), 0) AS penalty
  FROM wb_finance
  WHERE date_sales BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
  GROUP BY organization_id, sku
), t AS (
  SELECT coalesce(sum(CASE WHEN sku = 0 THEN penalty END), 0) AS pool, sum(revenue_spp) AS total FROM r
)
SELECT organization_id, sku, revenue_spp,
  penalty + CASE WHEN t.total = 0 THEN 0 ELSE revenue_spp / t.total END * t.pool AS penalties
FROM r, t
WHERE sku <> 0
