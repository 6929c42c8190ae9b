-- continues wb_unit_economics_report
, costs AS (
  SELECT CAST(nm_id AS VARCHAR) AS nm, avg(coalesce(purchase_price, 0)) AS purchase_price,
    avg(coalesce(packaging, 0) + coalesce(marking_fee, 0)) AS package_full, avg(coalesce(rrp, 0)) AS rrp, avg(coalesce(mrp, 0)) AS mrp
  FROM wb_unit_costs GROUP BY 1
)
SELECT r.*, coalesce(c.purchase_price, 0) AS purchase_price, coalesce(c.package_full, 0) AS package_full,
  coalesce(c.purchase_price + c.package_full, 0) AS cost, coalesce(c.rrp, 0) AS rrp, coalesce(c.mrp, 0) AS mrp
FROM wb_report r LEFT JOIN costs c ON r.sku = c.nm
