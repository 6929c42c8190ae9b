WITH pages AS (SELECT page_id, endpoint, organization_id, body, try_cast(body AS JSON) AS j FROM api_pages),
oz_list AS (
  SELECT organization_id, unnest(from_json(j -> '$.result.items', '[{"product_id":"BIGINT","offer_id":"VARCHAR"}]')) AS i
  FROM pages WHERE endpoint = 'oz_product_list' AND json_type(j -> '$.result') = 'OBJECT' AND json_type(j -> '$.result.items') = 'ARRAY'
), oz_info AS (
  SELECT organization_id, page_id, CAST(j ->> '$.product_id' AS BIGINT) AS product_id,
         CASE WHEN json_type(j -> '$.result') = 'OBJECT' THEN j ->> '$.result.name' END AS name,
         CASE WHEN json_type(j -> '$.result') = 'OBJECT' THEN CAST(j ->> '$.result.sku' AS BIGINT) END AS sku
  FROM pages WHERE endpoint = 'oz_product_info' AND j IS NOT NULL
), oz_latest AS (
  SELECT organization_id, product_id, arg_max(name, page_id) AS name, arg_max(sku, page_id) AS sku
  FROM oz_info WHERE product_id IS NOT NULL GROUP BY 1, 2
), oz_products AS (
  SELECT l.organization_id, CASE l.organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization, l.i.product_id AS product_id,
         l.i.offer_id AS seller_article, d.name, d.sku
  FROM oz_list l LEFT JOIN oz_latest d ON d.organization_id = l.organization_id AND d.product_id = l.i.product_id
)
SELECT * FROM oz_products
