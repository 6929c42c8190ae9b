WITH p AS (SELECT page_id, endpoint, try_cast(body AS JSON) AS j FROM api_pages),
s AS (
  SELECT page_id, endpoint,
    CASE endpoint
      WHEN 'wb_cards' THEN json_type(j -> '$.cards') = 'ARRAY'
      WHEN 'wb_acceptance' THEN json_type(j -> '$.report') = 'ARRAY'
      WHEN 'wb_adverts' THEN json_type(j -> '$.adverts') = 'ARRAY'
      WHEN 'oz_product_list' THEN json_type(j -> '$.result') = 'OBJECT' AND json_type(j -> '$.result.items') = 'ARRAY'
      WHEN 'oz_product_info' THEN json_type(j -> '$.result') = 'OBJECT'
      ELSE false END AS ok,
    CASE endpoint
      WHEN 'wb_cards' THEN json_array_length(j -> '$.cards')
      WHEN 'wb_acceptance' THEN json_array_length(j -> '$.report')
      WHEN 'wb_adverts' THEN json_array_length(j -> '$.adverts')
      WHEN 'oz_product_list' THEN json_array_length(j -> '$.result.items')
      WHEN 'oz_product_info' THEN 1 END AS n
  FROM p
)
SELECT page_id, endpoint, CASE WHEN coalesce(ok, false) THEN 'ok' ELSE 'quarantined' END AS status,
       CAST(CASE WHEN coalesce(ok, false) THEN n ELSE 0 END AS INTEGER) AS items
FROM s
