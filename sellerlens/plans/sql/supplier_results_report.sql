WITH facts AS (
  SELECT 'WB' AS channel, CAST(sku AS VARCHAR) AS sku, sum(sales_count) AS sold, sum(return_count) AS returned,
    sum(sales_spp - return_spp) AS revenue, sum(sales_count - return_count) AS net
  FROM wb_finance WHERE date_sales BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 2
  UNION ALL
  SELECT 'OZ', CAST(coalesce(sku, 0) AS VARCHAR), sum(quantity) FILTER (accrual_type = 'Выручка'), sum(quantity) FILTER (accrual_type = 'Возврат выручки'),
    sum(amount) FILTER (accrual_type IN ('Выручка', 'Возврат выручки', 'Программы партнёров')),
    sum(CASE accrual_type WHEN 'Выручка' THEN quantity WHEN 'Возврат выручки' THEN -quantity END)
  FROM oz_ledger WHERE accrual_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 2
), costs AS (
  SELECT 'WB' AS channel, CAST(nm_id AS VARCHAR) AS sku, avg(coalesce(purchase_price, 0) + coalesce(packaging, 0) + coalesce(marking_fee, 0)) AS cost
  FROM wb_unit_costs GROUP BY 2
  UNION ALL SELECT 'OZ', CAST(oz_sku AS VARCHAR), avg(coalesce(cost, 0) + coalesce(marking_fee, 0)) FROM oz_unit_costs GROUP BY 2
), names AS (
  SELECT DISTINCT m.marketplace AS channel, CAST(m.marketplace_article AS VARCHAR) AS sku, c.name
  FROM market_articles m JOIN supplier_products s USING (product_id) JOIN counterparties c USING (counterparty_id)
  WHERE s.supplier_article IS NOT NULL AND c.name IS NOT NULL AND m.marketplace_article <> 0
), shared AS (
  SELECT f.*, n.name, coalesce(c.cost, 0) AS cost, greatest((SELECT count(*) FROM names x WHERE x.channel = f.channel AND x.sku = f.sku), 1) AS n
  FROM facts f LEFT JOIN names n USING (channel, sku) LEFT JOIN costs c ON c.channel = f.channel AND c.sku = f.sku
)
SELECT name AS supplier, channel, CAST(sum(coalesce(sold, 0) / n) AS DOUBLE) AS sold_units, CAST(sum(coalesce(returned, 0) / n) AS DOUBLE) AS returned_units,
  sum(coalesce(revenue, 0) / n) AS revenue, CAST(sum(coalesce(net, 0) * cost / n) AS DOUBLE) AS goods_cost
FROM shared GROUP BY 1, 2
