WITH s AS (
  SELECT *, CAST(created_at AS DATE) AS day,
         max(created_at) OVER (PARTITION BY nm_id, CAST(created_at AS DATE)) AS m
  FROM wb_stock_snapshots
)
SELECT created_at, nm_id, organization_id, barcode, warehouse_name, subject, quantity, quantity_full,
       in_way_from_client, in_way_to_client, day
FROM s
WHERE date_trunc('hour', created_at) = date_trunc('hour', m)
  AND date_trunc('minute', m) - date_trunc('minute', created_at) < INTERVAL 5 MINUTE
  AND warehouse_name IS DISTINCT FROM 'Санкт-Петербург Шушары'
