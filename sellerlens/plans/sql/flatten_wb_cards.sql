WITH pages AS (SELECT page_id, endpoint, organization_id, body, try_cast(body AS JSON) AS j FROM api_pages),
cards AS (
  SELECT page_id, CASE organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization,
         unnest(from_json(j -> '$.cards', '[{"nmID":"BIGINT","vendorCode":"VARCHAR","subjectName":"VARCHAR","brand":"VARCHAR","title":"VARCHAR","createdAt":"VARCHAR","updatedAt":"VARCHAR","tags":[{"name":"VARCHAR"}]}]')) AS c
  FROM pages WHERE endpoint = 'wb_cards' AND json_type(j -> '$.cards') = 'ARRAY'
), flat_cards AS (
  SELECT page_id, organization, c.nmID AS nm_id, c.vendorCode AS vendor_code, c.subjectName AS subject, c.brand AS brand,
         c.title AS title, CASE WHEN len(c.tags) > 0 THEN c.tags[1].name ELSE 'нет менеджера' END AS manager,
         c.createdAt AS created_at, c.updatedAt AS updated_at
  FROM cards
), catalog AS (
  SELECT *,
    CASE
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%кожан%' AND lower(subject) LIKE '%куртк%' THEN 'Куртки кожаные'
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%зимн%' AND lower(title) NOT LIKE '%стеган%' THEN 'Куртки зимние'
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%демисез%' THEN 'Куртки демисезон'
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%стеган%' THEN 'Куртки стеганные'
      WHEN lower(title) LIKE '%пальто%' AND lower(title) LIKE '%пиджак%' THEN 'Пальто-пиджак'
      WHEN lower(title) LIKE '%дублен%' AND lower(title) LIKE '%авиатор%' THEN 'Дубленки авиатор'
      WHEN lower(title) LIKE '%дублен%' AND (lower(title) LIKE '%двух%' OR lower(title) LIKE '%двуст%') THEN 'Дубленки двухсторонние'
      ELSE subject END AS subcategory
  FROM (SELECT DISTINCT organization, nm_id, vendor_code, title, subject, manager FROM flat_cards
        WHERE organization IS NOT NULL AND nm_id IS NOT NULL AND vendor_code IS NOT NULL AND title IS NOT NULL
          AND subject IS NOT NULL AND manager IS NOT NULL)
)
SELECT * FROM flat_cards
