WITH pages AS (SELECT page_id, endpoint, organization_id, body, try_cast(body AS JSON) AS j FROM api_pages),
adv AS (
  SELECT organization_id, unnest(from_json(j -> '$.adverts', '[{"advertId":"BIGINT","type":"INTEGER","status":"INTEGER","changeTime":"VARCHAR"}]')) AS a
  FROM pages WHERE endpoint = 'wb_adverts' AND json_type(j -> '$.adverts') = 'ARRAY'
), flat_adv AS (
  SELECT a.advertId AS external_id, organization_id, a.type AS type, a.status AS status, a.changeTime AS change_time FROM adv
)
SELECT * FROM flat_adv
