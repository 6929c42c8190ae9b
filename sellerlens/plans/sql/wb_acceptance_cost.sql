WITH snap AS (
  SELECT *, CAST(created_at AS DATE) AS day, max(created_at) OVER (PARTITION BY nm_id, CAST(created_at AS DATE)) AS m
  FROM wb_stock_snapshots
), kept AS (
  SELECT * FROM snap
  WHERE date_trunc('hour', created_at) = date_trunc('hour', m)
    AND date_trunc('minute', m) - date_trunc('minute', created_at) < INTERVAL 5 MINUTE
    AND warehouse_name IS DISTINCT FROM 'Санкт-Петербург Шушары'
), obs_org AS (
  SELECT day, nm_id, CASE organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization, CAST(sum(quantity + in_way_from_client) AS DOUBLE) AS stock
  FROM kept GROUP BY 1, 2, 3
), obs AS (SELECT nm_id, day, sum(stock) AS stock FROM obs_org GROUP BY 1, 2),
cal AS (SELECT nm_id, CAST(d AS DATE) AS day FROM (SELECT DISTINCT nm_id FROM obs),
        range(DATE '2024-01-01', DATE '2025-05-18' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
jn AS (
  SELECT cal.nm_id, cal.day, obs.stock AS o,
    (SELECT max(day) FROM obs p WHERE p.nm_id = cal.nm_id AND p.day <= cal.day) AS pd,
    (SELECT min(day) FROM obs n WHERE n.nm_id = cal.nm_id AND n.day >= cal.day) AS nd
  FROM cal LEFT JOIN obs USING (nm_id, day)
), interp AS (
  SELECT jn.nm_id, jn.day,
    CASE WHEN jn.o IS NOT NULL THEN jn.o WHEN pv.stock IS NULL THEN NULL WHEN nv.stock IS NULL THEN pv.stock
         ELSE pv.stock + (nv.stock - pv.stock) * datediff('day', jn.pd, jn.day) / datediff('day', jn.pd, jn.nd) END AS stock
  FROM jn LEFT JOIN obs pv ON pv.nm_id = jn.nm_id AND pv.day = jn.pd LEFT JOIN obs nv ON nv.nm_id = jn.nm_id AND nv.day = jn.nd
), stock_sum AS (
  SELECT nm_id, coalesce(sum(stock) FILTER (WHERE day = DATE '2025-05-18'), 0) AS closing_stock,
         coalesce(sum(stock) FILTER (WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'), 0) / (datediff('day', DATE '2025-01-01', DATE '2025-05-18') + 1.0) AS average_stock
  FROM interp GROUP BY nm_id
),
rates AS (
  SELECT week_start, organization, coalesce(sum(transit), 0) / 7.0 AS transit_day,
         coalesce(sum(intake), 0) / 7.0 AS intake_day, coalesce(sum(storage), 0) / 7.0 AS storage_day
  FROM weekly_fees GROUP BY 1, 2
), days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-05-18' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
lookup AS (SELECT day, (SELECT max(week_start) FROM weekly_fees WHERE week_start <= day) AS fee_week_start FROM days),
alloc_rows AS (
  SELECT o.day, o.nm_id, o.organization,
         CASE WHEN tot.s = 0 THEN 0 ELSE o.stock / tot.s END AS share, r.transit_day, r.intake_day, r.storage_day
  FROM obs_org o
  JOIN (SELECT day, organization, sum(stock) AS s FROM obs_org GROUP BY 1, 2) tot USING (day, organization)
  JOIN lookup l ON l.day = o.day
  JOIN rates r ON r.week_start = l.fee_week_start AND r.organization = o.organization
  WHERE o.day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' AND o.organization IS NOT NULL
), fee_alloc AS (
  SELECT p.nm_id, coalesce(sum(a.share * a.transit_day), 0) AS transit, coalesce(sum(a.share * a.intake_day), 0) AS intake,
         coalesce(sum(a.share * a.storage_day), 0) AS storage
  FROM (SELECT DISTINCT nm_id FROM obs) p LEFT JOIN alloc_rows a USING (nm_id) GROUP BY p.nm_id
)
SELECT nm_id, CAST(NULL AS VARCHAR) AS organization, 'allocated' AS basis, intake FROM fee_alloc
