-- continues channel_summary_report
, wb_costs AS (
  SELECT CAST(nm_id AS VARCHAR) AS nm, avg(coalesce(purchase_price, 0)) + avg(coalesce(packaging, 0) + coalesce(marking_fee, 0)) AS cost
  FROM wb_unit_costs GROUP BY 1
), wb_goods AS (
  SELECT article, sum(sales_with_return * coalesce(cost, 0)) AS goods FROM wb_report LEFT JOIN wb_costs ON sku = nm GROUP BY 1
), oz_goods AS (
  SELECT colour_article, avg(coalesce(cost, 0) + coalesce(marking_fee, 0)) AS cost FROM oz_unit_costs GROUP BY 1
), sums AS (
  SELECT channel, article, sum(revenue_our_price) AS revenue_our_price, sum(revenue_netto) AS revenue_netto, sum(net_units) AS net_units,
    sum(tax) AS tax, sum(expenses) AS expenses, sum(ads) AS ads
  FROM summary GROUP BY 1, 2
), costed AS (
  SELECT s.*, CASE s.channel WHEN 'WB' THEN w.goods ELSE coalesce(net_units * o.cost, 0) END AS goods_cost
  FROM sums s LEFT JOIN wb_goods w ON s.article IS NOT DISTINCT FROM w.article LEFT JOIN oz_goods o ON s.article = o.colour_article
), ranked AS (
  SELECT *, row_number() OVER w AS rank, sum(greatest(revenue_netto, 0)) OVER (PARTITION BY channel) AS total,
    coalesce(sum(greatest(revenue_netto, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM costed WINDOW w AS (PARTITION BY channel ORDER BY round(revenue_netto, 2) DESC, article NULLS LAST)
)
SELECT channel, article, revenue_our_price, revenue_netto, net_units, goods_cost,
  revenue_our_price - expenses - ads - tax - goods_cost AS profit, rank,
  CASE WHEN NOT round(revenue_netto, 2) > 0 THEN 'C' WHEN above / total < 0.8 THEN 'A' WHEN above / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
