WITH s AS (
  SELECT *, max(created_at) OVER (PARTITION BY nm_id, CAST(created_at AS DATE)) AS m FROM wb_stock_snapshots
), k AS (
  SELECT nm_id, CAST(created_at AS DATE) AS day, quantity + in_way_from_client AS st FROM s
  WHERE date_trunc('hour', created_at) = date_trunc('hour', m)
    AND date_trunc('minute', m) - date_trunc('minute', created_at) < INTERVAL 5 MINUTE
    AND warehouse_name IS DISTINCT FROM 'Санкт-Петербург Шушары'
), obs AS (SELECT nm_id, day, CAST(sum(st) AS DOUBLE) AS stock FROM k GROUP BY 1, 2),
cal AS (SELECT nm_id, CAST(d AS DATE) AS day FROM (SELECT DISTINCT nm_id FROM obs),
        range(DATE '2024-01-01', DATE '2025-05-19', INTERVAL 1 DAY) t(d)),
j AS (
  SELECT cal.nm_id, cal.day, obs.stock AS o,
    (SELECT max(day) FROM obs p WHERE p.nm_id = cal.nm_id AND p.day <= cal.day) AS pd,
    (SELECT min(day) FROM obs n WHERE n.nm_id = cal.nm_id AND n.day >= cal.day) AS nd
  FROM cal LEFT JOIN obs USING (nm_id, day)
),
interp AS (
SELECT j.nm_id, j.day,
  CASE WHEN j.o IS NOT NULL THEN j.o
       WHEN pv.stock IS NULL THEN NULL
       WHEN nv.stock IS NULL THEN pv.stock
       ELSE pv.stock + (nv.stock - pv.stock) * datediff('day', j.pd, j.day) / datediff('day', j.pd, j.nd) END AS stock
FROM j LEFT JOIN obs pv ON pv.nm_id = j.nm_id AND pv.day = j.pd
       LEFT JOIN obs nv ON nv.nm_id = j.nm_id AND nv.day = j.nd
)
SELECT nm_id, coalesce(sum(stock) FILTER (WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'), 0) / 138.0 AS average_stock FROM interp GROUP BY nm_id
