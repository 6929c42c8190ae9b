WITH pages AS (SELECT page_id, endpoint, organization_id, body, try_cast(body AS JSON) AS j FROM api_pages),
adv AS (
  SELECT organization_id, unnest(from_json(j -> '$.adverts', '[{"advertId":"BIGINT","type":"INTEGER","status":"INTEGER","changeTime":"VARCHAR"}]')) AS a
  FROM pages WHERE endpoint = 'wb_adverts' AND json_type(j -> '$.adverts') = 'ARRAY'
), flat_adv AS (
  SELECT a.advertId AS external_id, organization_id, a.type AS type, a.status AS status, a.changeTime AS change_time FROM adv
),
ads_daily AS (
  SELECT s.stat_date, coalesce(CASE v.organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END, '0') AS organization, s.external_id, s.article AS nm_id,
         CAST(sum(s.stat_sum) AS DECIMAL(24,2)) AS internal_ads_sum, sum(s.clicks) AS clicks_sum, sum(s.views) AS views_sum
  FROM wb_ad_stats s LEFT JOIN flat_adv v ON s.external_id = v.external_id
  WHERE s.stat_date >= DATE '2025-01-01'
  GROUP BY 1, 2, 3, 4
)
SELECT nm_id, CAST(sum(internal_ads_sum) AS DOUBLE) AS internal_ads FROM ads_daily WHERE stat_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1
