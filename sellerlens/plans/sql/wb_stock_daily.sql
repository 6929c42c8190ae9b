WITH s AS (
  SELECT *, CAST(created_at AS DATE) AS day,
         max(created_at) OVER (PARTITION BY nm_id, CAST(created_at AS DATE)) AS m
  FROM wb_stock_snapshots
), k AS (
  SELECT * FROM s
  WHERE date_trunc('hour', created_at) = date_trunc('hour', m)
    AND date_trunc('minute', m) - date_trunc('minute', created_at) < INTERVAL 5 MINUTE
    AND warehouse_name IS DISTINCT FROM 'Санкт-Петербург Шушары'
)
SELECT day, nm_id, subject,
  CASE organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3'
       WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization,
  warehouse_name, sum(quantity) AS quantity, sum(quantity_full) AS quantity_full,
  sum(in_way_from_client) AS in_way_from_client, sum(in_way_to_client) AS in_way_to_client,
  sum(quantity + in_way_from_client + 0.7 * in_way_to_client) AS effective_stock
FROM k GROUP BY 1, 2, 3, 4, 5
