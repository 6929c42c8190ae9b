WITH r AS (
  SELECT organization_id, sku, coalesce(sum(sales_spp), 0) - coalesce(sum(return_spp), 0) AS revenue_netto
  FROM wb_finance
  WHERE date_sales BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
  GROUP BY organization_id, sku
)
SELECT organization_id, sku, revenue_netto,
  revenue_netto * (CASE organization_id WHEN 'Организация 1' THEN 0.07 WHEN 'Организация 5' THEN 0.11
                   WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05) AS tax
FROM r
