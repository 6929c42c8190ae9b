WITH r AS (
  SELECT organization_id, sku, coalesce(sum(sales_spp - return_spp), 0) AS revenue_spp,
         coalesce(sum(penalty), 0) AS penalty,
         coalesce(sum(sales_spp), 0) - coalesce(sum(return_spp), 0) AS revenue_netto
  FROM wb_finance
  WHERE date_sales BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
  GROUP BY organization_id, sku
), t AS (
  SELECT coalesce(sum(CASE WHEN sku = 0 THEN penalty END), 0) AS pool, sum(revenue_spp) AS total FROM r
), pages AS (
  SELECT page_id, organization_id, try_cast(body AS JSON) AS j FROM api_pages WHERE endpoint = 'wb_cards'
), cards AS (
  SELECT CASE organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3'
              WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization,
         unnest(from_json(j -> '$.cards', '[{"nmID":"BIGINT","vendorCode":"VARCHAR","subjectName":"VARCHAR","title":"VARCHAR","tags":[{"name":"VARCHAR"}]}]')) AS c
  FROM pages WHERE json_type(j -> '$.cards') = 'ARRAY'
), flat AS (
  SELECT DISTINCT organization, c.nmID AS nm_id, c.vendorCode AS vendor_code, c.title AS title, c.subjectName AS subject,
         CASE WHEN len(c.tags) > 0 THEN c.tags[1].name ELSE 'нет менеджера' END AS manager
  FROM cards
), cat AS (
  SELECT nm_id, subject,
    CASE
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%кожан%' AND lower(subject) LIKE '%куртк%' THEN 'Куртки кожаные'
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%зимн%' AND lower(title) NOT LIKE '%стеган%' THEN 'Куртки зимние'
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%демисез%' THEN 'Куртки демисезон'
      WHEN lower(title) LIKE '%куртка%' AND lower(title) LIKE '%стеган%' THEN 'Куртки стеганные'
      WHEN lower(title) LIKE '%пальто%' AND lower(title) LIKE '%пиджак%' THEN 'Пальто-пиджак'
      WHEN lower(title) LIKE '%дублен%' AND lower(title) LIKE '%авиатор%' THEN 'Дубленки авиатор'
      WHEN lower(title) LIKE '%дублен%' AND (lower(title) LIKE '%двух%' OR lower(title) LIKE '%двуст%') THEN 'Дубленки двухсторонние'
      ELSE subject END AS subcategory
  FROM flat
  WHERE organization IS NOT NULL AND nm_id IS NOT NULL AND vendor_code IS NOT NULL AND title IS NOT NULL
    AND subject IS NOT NULL AND manager IS NOT NULL
), one AS (
  SELECT nm_id, min(subcategory) AS subcategory, arg_min(subject, subcategory || chr(1) || subject) AS subject
  FROM cat GROUP BY nm_id
), p AS (
  SELECT organization_id, sku, revenue_netto,
    penalty + CASE WHEN t.total = 0 THEN 0 ELSE revenue_spp / t.total END * t.pool AS penalties,
    revenue_netto * (CASE organization_id WHEN 'Организация 1' THEN 0.07 WHEN 'Организация 5' THEN 0.11
                     WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05) AS tax
  FROM r, t WHERE sku <> 0
)
SELECT p.organization_id, p.sku, one.subject, one.subcategory, p.revenue_netto, p.penalties, p.tax,
       p.revenue_netto - p.penalties - p.tax AS earnings
FROM p LEFT JOIN one ON one.nm_id = p.sku
