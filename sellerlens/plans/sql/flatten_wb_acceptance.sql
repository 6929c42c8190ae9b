WITH pages AS (SELECT page_id, endpoint, organization_id, body, try_cast(body AS JSON) AS j FROM api_pages),
acc AS (
  SELECT page_id, organization_id, unnest(from_json(j -> '$.report', '[{"nmID":"BIGINT","total":"DOUBLE","giCreateDate":"VARCHAR"}]')) AS r
  FROM pages WHERE endpoint = 'wb_acceptance' AND json_type(j -> '$.report') = 'ARRAY'
), flat_acc AS (
  SELECT page_id, organization_id, r.nmID AS nm_id, r.total AS total,
         CASE WHEN regexp_full_match(r.giCreateDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(r.giCreateDate, '%Y-%m-%d') AS DATE) END AS gi_create_date
  FROM acc
)
SELECT * FROM flat_acc
