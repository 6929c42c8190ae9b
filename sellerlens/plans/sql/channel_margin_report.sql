WITH sheets AS (
  SELECT sheet, organization, run_date, sku, amount, note, CASE WHEN sheet = 'oz_ads' THEN (CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END) ELSE coalesce(CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{2}') THEN CAST(try_strptime(substr(t, 1, 6) || '20' || substr(t, 7, 2), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END) END AS run_day
  FROM (SELECT *, regexp_replace(run_date, '^\s+|\s+$', '', 'g') AS t FROM marketing_spend)
),
pages AS (SELECT page_id, endpoint, organization_id, body, try_cast(body AS JSON) AS j FROM api_pages),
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
),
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
),
snap AS (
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
),
ext AS (
  SELECT sku, coalesce(sum(amount) FILTER (WHERE sheet = 'external_ads'), 0) AS external_ads,
         coalesce(sum(amount) FILTER (WHERE sheet = 'bloggers'), 0) AS bloggers,
         coalesce(sum(amount) FILTER (WHERE sheet = 'giveaways'), 0) AS giveaways
  FROM sheets WHERE sheet IN ('external_ads', 'bloggers', 'giveaways') AND sku IS NOT NULL
    AND CAST(run_day + INTERVAL 7 DAY AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
  GROUP BY sku
),
fin AS (
  SELECT organization_id, sku, sum(sales_spp) AS sales_spp, sum(return_spp) AS return_spp,
    sum(sales_spp - return_spp) AS revenue_spp, sum(sales_op - return_op) AS revenue_op,
    sum(sales_count) AS sales_count, sum(return_count) AS return_count, sum(sales_count - return_count) AS sales_with_return,
    sum(log_to_wb) AS log_to_wb, sum(log_to_seller) AS log_to_seller,
    sum(logistics_full - log_to_wb - log_to_seller) AS log_sales,
    sum((sales_op - return_op) - (sales_spp - return_spp)) AS spp,
    sum(log_to_client_sales + log_to_client_cancel) AS orders, sum(penalty) AS penalty, sum(comission) AS comission
  FROM wb_finance WHERE date_sales BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
  GROUP BY 1, 2
),
wb_ads AS (
  SELECT nm_id, CAST(sum(internal_ads_sum) AS DOUBLE) AS internal_ads FROM ads_daily WHERE stat_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1
), j1 AS (
  SELECT coalesce(fin.sku, fa.nm_id) AS sku, fin.*, fa.transit, fa.intake AS intake_alloc, fa.storage
  FROM fin FULL JOIN fee_alloc fa ON fin.sku = fa.nm_id
), j2 AS (SELECT coalesce(j1.sku, a.nm_id) AS sku2, j1.* EXCLUDE (sku), a.internal_ads FROM j1 FULL JOIN wb_ads a ON j1.sku = a.nm_id),
j3 AS (SELECT j2.*, e.external_ads + e.bloggers + e.giveaways AS external_total FROM j2 LEFT JOIN ext e ON j2.sku2 = e.sku),
j4 AS (SELECT coalesce(j3.sku2, s.nm_id) AS sku3, j3.* EXCLUDE (sku2), s.closing_stock FROM j3 FULL JOIN (SELECT nm_id, closing_stock FROM stock_sum) s ON j3.sku2 = s.nm_id),
j5 AS (SELECT j4.*, s.average_stock FROM j4 LEFT JOIN (SELECT nm_id, average_stock FROM stock_sum) s ON j4.sku3 = s.nm_id),
j6 AS (SELECT j5.*, c.organization AS cat_org, c.subject, c.subcategory, c.vendor_code, c.manager
       FROM j5 LEFT JOIN catalog c ON j5.sku3 = c.nm_id),
rows_ AS (
  SELECT sku3 AS sku, coalesce(organization_id, cat_org) AS organization, subject, subcategory, vendor_code AS article,
    coalesce(manager, 'нет менеджера') AS manager,
    coalesce(orders, 0) AS orders, coalesce(sales_count, 0) AS sales_count, coalesce(sales_with_return, 0) AS sales_with_return,
    coalesce(return_count, 0) AS return_count, coalesce(revenue_spp, 0) AS revenue_spp, coalesce(sales_spp, 0) AS sales,
    coalesce(return_spp, 0) AS "return", coalesce(spp, 0) AS discount, coalesce(comission, 0) AS commission,
    coalesce(penalty, 0) AS penalty, coalesce(log_to_seller, 0) AS return_logistics,
    coalesce(log_to_wb, 0) + coalesce(transit, 0) AS inbound_logistics, coalesce(log_sales, 0) AS sales_logistics,
    coalesce(storage, 0) AS storage, coalesce(intake_alloc, 0) AS intake, coalesce(internal_ads, 0) AS internal_ads,
    coalesce(closing_stock, 0) AS closing_stock, coalesce(revenue_op, 0) AS revenue_op,
    coalesce(average_stock, 0) AS average_stock, coalesce(external_total, 0) AS external_ads
  FROM j6
), wtot AS (SELECT coalesce(sum(CASE WHEN sku = 0 THEN penalty END), 0) AS pool, sum(revenue_spp) AS total FROM rows_),
wb_report AS (
  SELECT 'WB' AS channel, organization, subject, subcategory, article, CAST(sku AS VARCHAR) AS sku, manager, orders,
    sales_count, sales_with_return, return_count, revenue_spp, sales, "return", discount, commission,
    penalty + CASE WHEN tot.total = 0 THEN 0 ELSE revenue_spp / tot.total END * tot.pool AS penalties,
    return_logistics, inbound_logistics, sales_logistics, storage, intake, internal_ads, closing_stock, revenue_op,
    average_stock, external_ads
  FROM rows_, wtot tot WHERE sku IS DISTINCT FROM 0
),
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
),
ledger AS (
  SELECT coalesce(article, '0') AS article, coalesce(sku, 0) AS sku, organization,
    CAST(sum(CASE WHEN accrual_type IN ('Логистика', 'Обратная логистика') THEN quantity ELSE 0 END) AS DOUBLE) AS orders,
    CAST(sum(CASE WHEN accrual_type = 'Выручка' THEN quantity ELSE 0 END) AS DOUBLE) AS sales_count,
    CAST(sum(CASE WHEN accrual_type = 'Возврат выручки' THEN quantity ELSE 0 END) AS DOUBLE) AS return_count,
    CAST(sum(CASE WHEN accrual_type = 'Выручка' THEN quantity WHEN accrual_type = 'Возврат выручки' THEN -quantity ELSE 0 END) AS DOUBLE) AS sales_with_return,
    CAST(sum(CASE WHEN accrual_type = 'Выручка' OR (service_group = 'Продажи' AND accrual_type IN ('Баллы за скидки', 'Программы партнёров')) THEN amount ELSE 0 END) AS DOUBLE) AS sales_op,
    CAST(sum(CASE WHEN accrual_type = 'Возврат выручки' OR (service_group = 'Возвраты' AND accrual_type IN ('Баллы за скидки', 'Программы партнёров')) THEN -amount ELSE 0 END) AS DOUBLE) AS return_op,
    CAST(sum(CASE WHEN accrual_type IN ('Выручка', 'Возврат выручки', 'Баллы за скидки', 'Программы партнёров') THEN amount ELSE 0 END) AS DOUBLE) AS revenue_op,
    CAST(sum(CASE WHEN accrual_type = 'Выручка' OR (service_group = 'Продажи' AND accrual_type = 'Программы партнёров') THEN amount ELSE 0 END) AS DOUBLE) AS sales_spp,
    CAST(sum(CASE WHEN accrual_type = 'Возврат выручки' OR (service_group = 'Возвраты' AND accrual_type = 'Программы партнёров') THEN -amount ELSE 0 END) AS DOUBLE) AS return_spp,
    CAST(sum(CASE WHEN accrual_type IN ('Выручка', 'Возврат выручки', 'Программы партнёров') THEN amount ELSE 0 END) AS DOUBLE) AS revenue_spp,
    CAST(sum(CASE WHEN service_group = 'Вознаграждение Ozon' OR accrual_type = 'Эквайринг' THEN -amount ELSE 0 END) AS DOUBLE) AS commission,
    CAST(sum(CASE WHEN accrual_type = 'Баллы за скидки' THEN amount ELSE 0 END) AS DOUBLE) AS discount,
    CAST(sum(CASE WHEN accrual_type = 'Кросс-докинг' THEN -amount ELSE 0 END) AS DOUBLE) AS inbound_logistics,
    CAST(sum(CASE WHEN accrual_type IN ('Вывоз товара со склада силами Ozon: Доставка курьером', 'Доставка возвратов до склада продавца силами Ozon') THEN -amount ELSE 0 END) AS DOUBLE) AS return_logistics,
    CAST(sum(CASE WHEN service_group = 'Услуги доставки' OR (service_group = 'Услуги агентов' AND accrual_type IN ('Последняя миля', 'Последняя миля - отмена начисления')) THEN -amount ELSE 0 END) AS DOUBLE) AS sales_logistics,
    CAST(sum(CASE WHEN service_group IN ('Другие услуги', 'Компенсации и декомпенсации', 'Прочие начисления') OR (service_group = 'Услуги агентов' AND coalesce(accrual_type NOT IN ('Эквайринг', 'Последняя миля', 'Последняя миля - отмена начисления'), true)) THEN -amount ELSE 0 END) AS DOUBLE) AS other_services,
    CAST(sum(CASE WHEN service_group = 'Услуги FBO' AND coalesce(accrual_type NOT IN ('Кросс-докинг', 'Вывоз товара со склада силами Ozon: Доставка курьером', 'Доставка возвратов до склада продавца силами Ozon'), true) THEN -amount ELSE 0 END) AS DOUBLE) AS storage,
    CAST(sum(CASE WHEN accrual_type IN ('Баллы за отзывы', 'Приобретение отзывов на платформе') THEN -amount ELSE 0 END) AS DOUBLE) AS reviews,
    CAST(sum(CASE WHEN service_group = 'Продвижение и реклама' AND coalesce(accrual_type NOT IN ('Баллы за отзывы', 'Приобретение отзывов на платформе', 'Трафареты', 'Продвижение в поиске', 'Вывод в топ'), true) THEN -amount ELSE 0 END) AS DOUBLE) AS promotion
  FROM oz_ledger WHERE accrual_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1, 2, 3
),
ozd AS (
  SELECT CAST(created_at AS DATE) AS day, organization_id, item_code AS article,
         sum(promised_amount + free_to_sell_amount + reserved_amount) AS remains
  FROM oz_stock WHERE CAST(created_at AS DATE) >= DATE '2025-01-01' GROUP BY 1, 2, 3
), oz_close AS (SELECT article, sum(remains) AS closing_stock FROM ozd WHERE day = DATE '2025-05-18' GROUP BY 1),
oz_avg AS (SELECT article, avg(r) AS average_stock FROM (SELECT day, article, sum(remains) AS r FROM ozd
           WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1, 2) GROUP BY 1),
oz_ads AS (SELECT sku, coalesce(sum(amount), 0) AS internal_ads FROM sheets
           WHERE sheet = 'oz_ads' AND sku IS NOT NULL AND run_day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1),
oz_cat AS (SELECT DISTINCT seller_article AS cat_article, organization AS cat_org FROM oz_products),
a1 AS (SELECT coalesce(l.article, c.article) AS article, coalesce(l.sku, 0) AS sku, l.organization,
              l.orders, l.sales_count, l.return_count, l.sales_with_return, l.sales_op, l.return_op, l.revenue_op, l.sales_spp, l.return_spp, l.revenue_spp, l.commission, l.discount, l.inbound_logistics, l.return_logistics, l.sales_logistics, l.other_services, l.storage, l.reviews, l.promotion, c.closing_stock
       FROM ledger l FULL JOIN oz_close c ON l.article = c.article),
a2 AS (SELECT a1.*, v.average_stock FROM a1 LEFT JOIN oz_avg v ON a1.article = v.article),
a3 AS (SELECT a2.article, coalesce(a2.sku, d.sku) AS sku, a2.organization, a2.orders, a2.sales_count, a2.return_count, a2.sales_with_return, a2.sales_op, a2.return_op, a2.revenue_op, a2.sales_spp, a2.return_spp, a2.revenue_spp, a2.commission, a2.discount, a2.inbound_logistics, a2.return_logistics, a2.sales_logistics, a2.other_services, a2.storage, a2.reviews, a2.promotion,
              a2.closing_stock, a2.average_stock, d.internal_ads
       FROM a2 FULL JOIN oz_ads d ON a2.sku = d.sku),
a4 AS (SELECT a3.*, k.cat_org FROM a3 LEFT JOIN oz_cat k ON a3.article = k.cat_article),
art AS (
  SELECT coalesce(article, '0') AS article, coalesce(organization, cat_org, '0') AS organization,
    sum(coalesce(CAST(orders AS DOUBLE), 0)) AS orders, sum(coalesce(CAST(sales_count AS DOUBLE), 0)) AS sales_count, sum(coalesce(CAST(return_count AS DOUBLE), 0)) AS return_count, sum(coalesce(CAST(sales_with_return AS DOUBLE), 0)) AS sales_with_return, sum(coalesce(CAST(sales_op AS DOUBLE), 0)) AS sales_op, sum(coalesce(CAST(return_op AS DOUBLE), 0)) AS return_op, sum(coalesce(CAST(revenue_op AS DOUBLE), 0)) AS revenue_op, sum(coalesce(CAST(sales_spp AS DOUBLE), 0)) AS sales_spp, sum(coalesce(CAST(return_spp AS DOUBLE), 0)) AS return_spp, sum(coalesce(CAST(revenue_spp AS DOUBLE), 0)) AS revenue_spp, sum(coalesce(CAST(commission AS DOUBLE), 0)) AS commission, sum(coalesce(CAST(discount AS DOUBLE), 0)) AS discount, sum(coalesce(CAST(inbound_logistics AS DOUBLE), 0)) AS inbound_logistics, sum(coalesce(CAST(return_logistics AS DOUBLE), 0)) AS return_logistics, sum(coalesce(CAST(sales_logistics AS DOUBLE), 0)) AS sales_logistics, sum(coalesce(CAST(other_services AS DOUBLE), 0)) AS other_services, sum(coalesce(CAST(storage AS DOUBLE), 0)) AS storage, sum(coalesce(CAST(reviews AS DOUBLE), 0)) AS reviews, sum(coalesce(CAST(promotion AS DOUBLE), 0)) AS promotion, sum(coalesce(CAST(internal_ads AS DOUBLE), 0)) AS internal_ads, sum(coalesce(CAST(closing_stock AS DOUBLE), 0)) AS closing_stock, sum(coalesce(CAST(average_stock AS DOUBLE), 0)) AS average_stock
  FROM a4 GROUP BY 1, 2
), tot AS (
  SELECT sum(revenue_op) AS rev, sum(average_stock) AS st, sum(reviews) AS rv, sum(other_services) AS ot,
         sum(return_logistics) AS rl, sum(inbound_logistics) AS il FROM art
), org_tot AS (SELECT organization, sum(average_stock) AS st, sum(storage) AS sg FROM art GROUP BY 1),
realloc AS (
  SELECT art.* REPLACE (
    CASE WHEN tot.rev = 0 THEN 0 ELSE art.revenue_op / tot.rev END * tot.rv AS reviews,
    CASE WHEN o.st = 0 THEN 0 ELSE art.average_stock / o.st END * o.sg AS storage,
    CASE WHEN tot.st = 0 THEN 0 ELSE art.average_stock / tot.st END * tot.ot AS other_services,
    CASE WHEN tot.st = 0 THEN 0 ELSE art.average_stock / tot.st END * tot.rl AS return_logistics,
    CASE WHEN tot.st = 0 THEN 0 ELSE art.average_stock / tot.st END * tot.il AS inbound_logistics)
  FROM art, tot, org_tot o WHERE o.organization = art.organization
), colour AS (
  SELECT CASE WHEN strpos(article, '-') > 0 THEN regexp_replace(article, '-[^-]*$', '') ELSE article END AS colour_article,
         organization, sum(orders) AS orders, sum(sales_count) AS sales_count, sum(return_count) AS return_count, sum(sales_with_return) AS sales_with_return, sum(sales_op) AS sales_op, sum(return_op) AS return_op, sum(revenue_op) AS revenue_op, sum(sales_spp) AS sales_spp, sum(return_spp) AS return_spp, sum(revenue_spp) AS revenue_spp, sum(commission) AS commission, sum(discount) AS discount, sum(inbound_logistics) AS inbound_logistics, sum(return_logistics) AS return_logistics, sum(sales_logistics) AS sales_logistics, sum(other_services) AS other_services, sum(storage) AS storage, sum(reviews) AS reviews, sum(promotion) AS promotion, sum(internal_ads) AS internal_ads, sum(closing_stock) AS closing_stock, sum(average_stock) AS average_stock
  FROM realloc GROUP BY 1, 2
), oz_report AS (SELECT 'OZ' AS channel, * FROM colour WHERE colour_article IS DISTINCT FROM 'нет'),
summary AS (
  SELECT channel, organization, article, sales - "return" + discount AS revenue_our_price, sales - "return" AS revenue_netto,
    sales_with_return AS net_units,
    (sales - "return") * (CASE organization WHEN 'Организация 1' THEN 0.07 WHEN 'Организация 5' THEN 0.11 WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05) AS tax,
    discount + commission + return_logistics + inbound_logistics + sales_logistics + storage + intake + penalties AS expenses,
    internal_ads AS ads
  FROM wb_report
  UNION ALL
  SELECT channel, organization, colour_article, revenue_op, revenue_spp, sales_with_return,
    revenue_spp * (CASE organization WHEN 'Организация 4' THEN 0.07 WHEN 'Организация 5' THEN 0.11 WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05),
    commission + storage + other_services + return_logistics + inbound_logistics + sales_logistics,
    internal_ads + reviews + promotion
  FROM oz_report
)
SELECT channel, organization, article, revenue_netto, expenses, ads, tax,
  revenue_netto - expenses - ads - tax AS margin,
  CASE WHEN revenue_netto = 0 THEN NULL ELSE (revenue_netto - expenses - ads - tax) / revenue_netto END AS margin_share
FROM summary
