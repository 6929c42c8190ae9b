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
ads_daily_c AS (
  SELECT s.stat_date, coalesce(CASE v.organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END, '0') AS organization, s.external_id, s.article AS nm_id,
         CAST(sum(s.stat_sum) AS DECIMAL(24,2)) AS internal_ads_sum, sum(s.clicks) AS clicks_sum, sum(s.views) AS views_sum
  FROM wb_ad_stats s LEFT JOIN flat_adv v ON s.external_id = v.external_id
  WHERE s.stat_date >= DATE '2025-01-01'
  GROUP BY 1, 2, 3, 4
),
snap_c AS (
  SELECT *, CAST(created_at AS DATE) AS day, max(created_at) OVER (PARTITION BY nm_id, CAST(created_at AS DATE)) AS m
  FROM wb_stock_snapshots
), kept_c AS (
  SELECT * FROM snap_c
  WHERE date_trunc('hour', created_at) = date_trunc('hour', m)
    AND date_trunc('minute', m) - date_trunc('minute', created_at) < INTERVAL 5 MINUTE
    AND warehouse_name IS DISTINCT FROM 'Санкт-Петербург Шушары'
), obs_org_c AS (
  SELECT day, nm_id, CASE organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization, CAST(sum(quantity + in_way_from_client) AS DOUBLE) AS stock
  FROM kept_c GROUP BY 1, 2, 3
), obs_c AS (SELECT nm_id, day, sum(stock) AS stock FROM obs_org_c GROUP BY 1, 2),
cal_c AS (SELECT nm_id, CAST(d AS DATE) AS day FROM (SELECT DISTINCT nm_id FROM obs_c),
        range(DATE '2024-01-01', DATE '2025-05-18' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
jn_c AS (
  SELECT cal_c.nm_id, cal_c.day, obs_c.stock AS o,
    (SELECT max(day) FROM obs_c p WHERE p.nm_id = cal_c.nm_id AND p.day <= cal_c.day) AS pd,
    (SELECT min(day) FROM obs_c n WHERE n.nm_id = cal_c.nm_id AND n.day >= cal_c.day) AS nd
  FROM cal_c LEFT JOIN obs_c USING (nm_id, day)
), interp_c AS (
  SELECT jn_c.nm_id, jn_c.day,
    CASE WHEN jn_c.o IS NOT NULL THEN jn_c.o WHEN pv.stock IS NULL THEN NULL WHEN nv.stock IS NULL THEN pv.stock
         ELSE pv.stock + (nv.stock - pv.stock) * datediff('day', jn_c.pd, jn_c.day) / datediff('day', jn_c.pd, jn_c.nd) END AS stock
  FROM jn_c LEFT JOIN obs_c pv ON pv.nm_id = jn_c.nm_id AND pv.day = jn_c.pd LEFT JOIN obs_c nv ON nv.nm_id = jn_c.nm_id AND nv.day = jn_c.nd
), stock_sum_c AS (
  SELECT nm_id, coalesce(sum(stock) FILTER (WHERE day = DATE '2025-05-18'), 0) AS closing_stock,
         coalesce(sum(stock) FILTER (WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'), 0) / (datediff('day', DATE '2025-01-01', DATE '2025-05-18') + 1.0) AS average_stock
  FROM interp_c GROUP BY nm_id
),
rates_c AS (
  SELECT week_start, organization, coalesce(sum(transit), 0) / 7.0 AS transit_day,
         coalesce(sum(intake), 0) / 7.0 AS intake_day, coalesce(sum(storage), 0) / 7.0 AS storage_day
  FROM weekly_fees GROUP BY 1, 2
), days_c AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2025-05-18' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
lookup_c AS (SELECT day, (SELECT max(week_start) FROM weekly_fees WHERE week_start <= day) AS fee_week_start FROM days_c),
alloc_rows_c AS (
  SELECT o.day, o.nm_id, o.organization,
         CASE WHEN tot_c.s = 0 THEN 0 ELSE o.stock / tot_c.s END AS share, r.transit_day, r.intake_day, r.storage_day
  FROM obs_org_c o
  JOIN (SELECT day, organization, sum(stock) AS s FROM obs_org_c GROUP BY 1, 2) tot_c USING (day, organization)
  JOIN lookup_c l ON l.day = o.day
  JOIN rates_c r ON r.week_start = l.fee_week_start AND r.organization = o.organization
  WHERE o.day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' AND o.organization IS NOT NULL
), fee_alloc_c AS (
  SELECT p.nm_id, coalesce(sum(a.share * a.transit_day), 0) AS transit, coalesce(sum(a.share * a.intake_day), 0) AS intake,
         coalesce(sum(a.share * a.storage_day), 0) AS storage
  FROM (SELECT DISTINCT nm_id FROM obs_c) p LEFT JOIN alloc_rows_c a USING (nm_id) GROUP BY p.nm_id
),
ext_c AS (
  SELECT sku, coalesce(sum(amount) FILTER (WHERE sheet = 'external_ads'), 0) AS external_ads,
         coalesce(sum(amount) FILTER (WHERE sheet = 'bloggers'), 0) AS bloggers,
         coalesce(sum(amount) FILTER (WHERE sheet = 'giveaways'), 0) AS giveaways
  FROM sheets WHERE sheet IN ('external_ads', 'bloggers', 'giveaways') AND sku IS NOT NULL
    AND CAST(run_day + INTERVAL 7 DAY AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
  GROUP BY sku
),
fin_c AS (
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
wb_ads_c AS (
  SELECT nm_id, CAST(sum(internal_ads_sum) AS DOUBLE) AS internal_ads FROM ads_daily_c WHERE stat_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1
), j1_c AS (
  SELECT coalesce(fin_c.sku, fa.nm_id) AS sku, fin_c.*, fa.transit, fa.intake AS intake_alloc, fa.storage
  FROM fin_c FULL JOIN fee_alloc_c fa ON fin_c.sku = fa.nm_id
), j2_c AS (SELECT coalesce(j1_c.sku, a.nm_id) AS sku2, j1_c.* EXCLUDE (sku), a.internal_ads FROM j1_c FULL JOIN wb_ads_c a ON j1_c.sku = a.nm_id),
j3_c AS (SELECT j2_c.*, e.external_ads + e.bloggers + e.giveaways AS external_total FROM j2_c LEFT JOIN ext_c e ON j2_c.sku2 = e.sku),
j4_c AS (SELECT coalesce(j3_c.sku2, s.nm_id) AS sku3, j3_c.* EXCLUDE (sku2), s.closing_stock FROM j3_c FULL JOIN (SELECT nm_id, closing_stock FROM stock_sum_c) s ON j3_c.sku2 = s.nm_id),
j5_c AS (SELECT j4_c.*, s.average_stock FROM j4_c LEFT JOIN (SELECT nm_id, average_stock FROM stock_sum_c) s ON j4_c.sku3 = s.nm_id),
j6_c AS (SELECT j5_c.*, c.organization AS cat_org, c.subject, c.subcategory, c.vendor_code, c.manager
       FROM j5_c LEFT JOIN catalog c ON j5_c.sku3 = c.nm_id),
rows__c AS (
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
  FROM j6_c
), wtot_c AS (SELECT coalesce(sum(CASE WHEN sku = 0 THEN penalty END), 0) AS pool, sum(revenue_spp) AS total FROM rows__c),
wb_report_c AS (
  SELECT 'WB' AS channel, organization, subject, subcategory, article, CAST(sku AS VARCHAR) AS sku, manager, orders,
    sales_count, sales_with_return, return_count, revenue_spp, sales, "return", discount, commission,
    penalty + CASE WHEN tot_c.total = 0 THEN 0 ELSE revenue_spp / tot_c.total END * tot_c.pool AS penalties,
    return_logistics, inbound_logistics, sales_logistics, storage, intake, internal_ads, closing_stock, revenue_op,
    average_stock, external_ads
  FROM rows__c, wtot_c tot_c WHERE sku IS DISTINCT FROM 0
),
ledger_c AS (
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
ozd_c AS (
  SELECT CAST(created_at AS DATE) AS day, organization_id, item_code AS article,
         sum(promised_amount + free_to_sell_amount + reserved_amount) AS remains
  FROM oz_stock WHERE CAST(created_at AS DATE) >= DATE '2025-01-01' GROUP BY 1, 2, 3
), oz_close_c AS (SELECT article, sum(remains) AS closing_stock FROM ozd_c WHERE day = DATE '2025-05-18' GROUP BY 1),
oz_avg_c AS (SELECT article, avg(r) AS average_stock FROM (SELECT day, article, sum(remains) AS r FROM ozd_c
           WHERE day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1, 2) GROUP BY 1),
oz_ads_c AS (SELECT sku, coalesce(sum(amount), 0) AS internal_ads FROM sheets
           WHERE sheet = 'oz_ads' AND sku IS NOT NULL AND run_day BETWEEN DATE '2025-01-01' AND DATE '2025-05-18' GROUP BY 1),
oz_cat_c AS (SELECT DISTINCT seller_article AS cat_article, organization AS cat_org FROM oz_products),
a1_c AS (SELECT coalesce(l.article, c.article) AS article, coalesce(l.sku, 0) AS sku, l.organization,
              l.orders, l.sales_count, l.return_count, l.sales_with_return, l.sales_op, l.return_op, l.revenue_op, l.sales_spp, l.return_spp, l.revenue_spp, l.commission, l.discount, l.inbound_logistics, l.return_logistics, l.sales_logistics, l.other_services, l.storage, l.reviews, l.promotion, c.closing_stock
       FROM ledger_c l FULL JOIN oz_close_c c ON l.article = c.article),
a2_c AS (SELECT a1_c.*, v.average_stock FROM a1_c LEFT JOIN oz_avg_c v ON a1_c.article = v.article),
a3_c AS (SELECT a2_c.article, coalesce(a2_c.sku, d.sku) AS sku, a2_c.organization, a2_c.orders, a2_c.sales_count, a2_c.return_count, a2_c.sales_with_return, a2_c.sales_op, a2_c.return_op, a2_c.revenue_op, a2_c.sales_spp, a2_c.return_spp, a2_c.revenue_spp, a2_c.commission, a2_c.discount, a2_c.inbound_logistics, a2_c.return_logistics, a2_c.sales_logistics, a2_c.other_services, a2_c.storage, a2_c.reviews, a2_c.promotion,
              a2_c.closing_stock, a2_c.average_stock, d.internal_ads
       FROM a2_c FULL JOIN oz_ads_c d ON a2_c.sku = d.sku),
a4_c AS (SELECT a3_c.*, k.cat_org FROM a3_c LEFT JOIN oz_cat_c k ON a3_c.article = k.cat_article),
art_c AS (
  SELECT coalesce(article, '0') AS article, coalesce(organization, cat_org, '0') AS organization,
    sum(coalesce(CAST(orders AS DOUBLE), 0)) AS orders, sum(coalesce(CAST(sales_count AS DOUBLE), 0)) AS sales_count, sum(coalesce(CAST(return_count AS DOUBLE), 0)) AS return_count, sum(coalesce(CAST(sales_with_return AS DOUBLE), 0)) AS sales_with_return, sum(coalesce(CAST(sales_op AS DOUBLE), 0)) AS sales_op, sum(coalesce(CAST(return_op AS DOUBLE), 0)) AS return_op, sum(coalesce(CAST(revenue_op AS DOUBLE), 0)) AS revenue_op, sum(coalesce(CAST(sales_spp AS DOUBLE), 0)) AS sales_spp, sum(coalesce(CAST(return_spp AS DOUBLE), 0)) AS return_spp, sum(coalesce(CAST(revenue_spp AS DOUBLE), 0)) AS revenue_spp, sum(coalesce(CAST(commission AS DOUBLE), 0)) AS commission, sum(coalesce(CAST(discount AS DOUBLE), 0)) AS discount, sum(coalesce(CAST(inbound_logistics AS DOUBLE), 0)) AS inbound_logistics, sum(coalesce(CAST(return_logistics AS DOUBLE), 0)) AS return_logistics, sum(coalesce(CAST(sales_logistics AS DOUBLE), 0)) AS sales_logistics, sum(coalesce(CAST(other_services AS DOUBLE), 0)) AS other_services, sum(coalesce(CAST(storage AS DOUBLE), 0)) AS storage, sum(coalesce(CAST(reviews AS DOUBLE), 0)) AS reviews, sum(coalesce(CAST(promotion AS DOUBLE), 0)) AS promotion, sum(coalesce(CAST(internal_ads AS DOUBLE), 0)) AS internal_ads, sum(coalesce(CAST(closing_stock AS DOUBLE), 0)) AS closing_stock, sum(coalesce(CAST(average_stock AS DOUBLE), 0)) AS average_stock
  FROM a4_c GROUP BY 1, 2
), tot_c AS (
  SELECT sum(revenue_op) AS rev, sum(average_stock) AS st, sum(reviews) AS rv, sum(other_services) AS ot,
         sum(return_logistics) AS rl, sum(inbound_logistics) AS il FROM art_c
), org_tot_c AS (SELECT organization, sum(average_stock) AS st, sum(storage) AS sg FROM art_c GROUP BY 1),
realloc_c AS (
  SELECT art_c.* REPLACE (
    CASE WHEN tot_c.rev = 0 THEN 0 ELSE art_c.revenue_op / tot_c.rev END * tot_c.rv AS reviews,
    CASE WHEN o.st = 0 THEN 0 ELSE art_c.average_stock / o.st END * o.sg AS storage,
    CASE WHEN tot_c.st = 0 THEN 0 ELSE art_c.average_stock / tot_c.st END * tot_c.ot AS other_services,
    CASE WHEN tot_c.st = 0 THEN 0 ELSE art_c.average_stock / tot_c.st END * tot_c.rl AS return_logistics,
    CASE WHEN tot_c.st = 0 THEN 0 ELSE art_c.average_stock / tot_c.st END * tot_c.il AS inbound_logistics)
  FROM art_c, tot_c, org_tot_c o WHERE o.organization = art_c.organization
), colour_c AS (
  SELECT CASE WHEN strpos(article, '-') > 0 THEN regexp_replace(article, '-[^-]*$', '') ELSE article END AS colour_article,
         organization, sum(orders) AS orders, sum(sales_count) AS sales_count, sum(return_count) AS return_count, sum(sales_with_return) AS sales_with_return, sum(sales_op) AS sales_op, sum(return_op) AS return_op, sum(revenue_op) AS revenue_op, sum(sales_spp) AS sales_spp, sum(return_spp) AS return_spp, sum(revenue_spp) AS revenue_spp, sum(commission) AS commission, sum(discount) AS discount, sum(inbound_logistics) AS inbound_logistics, sum(return_logistics) AS return_logistics, sum(sales_logistics) AS sales_logistics, sum(other_services) AS other_services, sum(storage) AS storage, sum(reviews) AS reviews, sum(promotion) AS promotion, sum(internal_ads) AS internal_ads, sum(closing_stock) AS closing_stock, sum(average_stock) AS average_stock
  FROM realloc_c GROUP BY 1, 2
), oz_report_c AS (SELECT 'OZ' AS channel, * FROM colour_c WHERE colour_article IS DISTINCT FROM 'нет'),
summary_c AS (
  SELECT channel, organization, article, sales - "return" + discount AS revenue_our_price, sales - "return" AS revenue_netto,
    sales_with_return AS net_units,
    (sales - "return") * (CASE organization WHEN 'Организация 1' THEN 0.07 WHEN 'Организация 5' THEN 0.11 WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05) AS tax,
    discount + commission + return_logistics + inbound_logistics + sales_logistics + storage + intake + penalties AS expenses,
    internal_ads AS ads
  FROM wb_report_c
  UNION ALL
  SELECT channel, organization, colour_article, revenue_op, revenue_spp, sales_with_return,
    revenue_spp * (CASE organization WHEN 'Организация 4' THEN 0.07 WHEN 'Организация 5' THEN 0.11 WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05),
    commission + storage + other_services + return_logistics + inbound_logistics + sales_logistics,
    internal_ads + reviews + promotion
  FROM oz_report_c
),
ads_daily_p AS (
  SELECT s.stat_date, coalesce(CASE v.organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END, '0') AS organization, s.external_id, s.article AS nm_id,
         CAST(sum(s.stat_sum) AS DECIMAL(24,2)) AS internal_ads_sum, sum(s.clicks) AS clicks_sum, sum(s.views) AS views_sum
  FROM wb_ad_stats s LEFT JOIN flat_adv v ON s.external_id = v.external_id
  WHERE s.stat_date >= DATE '2025-05-12'
  GROUP BY 1, 2, 3, 4
),
snap_p AS (
  SELECT *, CAST(created_at AS DATE) AS day, max(created_at) OVER (PARTITION BY nm_id, CAST(created_at AS DATE)) AS m
  FROM wb_stock_snapshots
), kept_p AS (
  SELECT * FROM snap_p
  WHERE date_trunc('hour', created_at) = date_trunc('hour', m)
    AND date_trunc('minute', m) - date_trunc('minute', created_at) < INTERVAL 5 MINUTE
    AND warehouse_name IS DISTINCT FROM 'Санкт-Петербург Шушары'
), obs_org_p AS (
  SELECT day, nm_id, CASE organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization, CAST(sum(quantity + in_way_from_client) AS DOUBLE) AS stock
  FROM kept_p GROUP BY 1, 2, 3
), obs_p AS (SELECT nm_id, day, sum(stock) AS stock FROM obs_org_p GROUP BY 1, 2),
cal_p AS (SELECT nm_id, CAST(d AS DATE) AS day FROM (SELECT DISTINCT nm_id FROM obs_p),
        range(DATE '2024-01-01', DATE '2025-05-18' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
jn_p AS (
  SELECT cal_p.nm_id, cal_p.day, obs_p.stock AS o,
    (SELECT max(day) FROM obs_p p WHERE p.nm_id = cal_p.nm_id AND p.day <= cal_p.day) AS pd,
    (SELECT min(day) FROM obs_p n WHERE n.nm_id = cal_p.nm_id AND n.day >= cal_p.day) AS nd
  FROM cal_p LEFT JOIN obs_p USING (nm_id, day)
), interp_p AS (
  SELECT jn_p.nm_id, jn_p.day,
    CASE WHEN jn_p.o IS NOT NULL THEN jn_p.o WHEN pv.stock IS NULL THEN NULL WHEN nv.stock IS NULL THEN pv.stock
         ELSE pv.stock + (nv.stock - pv.stock) * datediff('day', jn_p.pd, jn_p.day) / datediff('day', jn_p.pd, jn_p.nd) END AS stock
  FROM jn_p LEFT JOIN obs_p pv ON pv.nm_id = jn_p.nm_id AND pv.day = jn_p.pd LEFT JOIN obs_p nv ON nv.nm_id = jn_p.nm_id AND nv.day = jn_p.nd
), stock_sum_p AS (
  SELECT nm_id, coalesce(sum(stock) FILTER (WHERE day = DATE '2025-05-18'), 0) AS closing_stock,
         coalesce(sum(stock) FILTER (WHERE day BETWEEN DATE '2025-05-12' AND DATE '2025-05-18'), 0) / (datediff('day', DATE '2025-05-12', DATE '2025-05-18') + 1.0) AS average_stock
  FROM interp_p GROUP BY nm_id
),
rates_p AS (
  SELECT week_start, organization, coalesce(sum(transit), 0) / 7.0 AS transit_day,
         coalesce(sum(intake), 0) / 7.0 AS intake_day, coalesce(sum(storage), 0) / 7.0 AS storage_day
  FROM weekly_fees GROUP BY 1, 2
), days_p AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-05-12', DATE '2025-05-18' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
lookup_p AS (SELECT day, (SELECT max(week_start) FROM weekly_fees WHERE week_start <= day) AS fee_week_start FROM days_p),
alloc_rows_p AS (
  SELECT o.day, o.nm_id, o.organization,
         CASE WHEN tot_p.s = 0 THEN 0 ELSE o.stock / tot_p.s END AS share, r.transit_day, r.intake_day, r.storage_day
  FROM obs_org_p o
  JOIN (SELECT day, organization, sum(stock) AS s FROM obs_org_p GROUP BY 1, 2) tot_p USING (day, organization)
  JOIN lookup_p l ON l.day = o.day
  JOIN rates_p r ON r.week_start = l.fee_week_start AND r.organization = o.organization
  WHERE o.day BETWEEN DATE '2025-05-12' AND DATE '2025-05-18' AND o.organization IS NOT NULL
), fee_alloc_p AS (
  SELECT p.nm_id, coalesce(sum(a.share * a.transit_day), 0) AS transit, coalesce(sum(a.share * a.intake_day), 0) AS intake,
         coalesce(sum(a.share * a.storage_day), 0) AS storage
  FROM (SELECT DISTINCT nm_id FROM obs_p) p LEFT JOIN alloc_rows_p a USING (nm_id) GROUP BY p.nm_id
),
ext_p AS (
  SELECT sku, coalesce(sum(amount) FILTER (WHERE sheet = 'external_ads'), 0) AS external_ads,
         coalesce(sum(amount) FILTER (WHERE sheet = 'bloggers'), 0) AS bloggers,
         coalesce(sum(amount) FILTER (WHERE sheet = 'giveaways'), 0) AS giveaways
  FROM sheets WHERE sheet IN ('external_ads', 'bloggers', 'giveaways') AND sku IS NOT NULL
    AND CAST(run_day + INTERVAL 7 DAY AS DATE) BETWEEN DATE '2025-05-12' AND DATE '2025-05-18'
  GROUP BY sku
),
fin_p AS (
  SELECT organization_id, sku, sum(sales_spp) AS sales_spp, sum(return_spp) AS return_spp,
    sum(sales_spp - return_spp) AS revenue_spp, sum(sales_op - return_op) AS revenue_op,
    sum(sales_count) AS sales_count, sum(return_count) AS return_count, sum(sales_count - return_count) AS sales_with_return,
    sum(log_to_wb) AS log_to_wb, sum(log_to_seller) AS log_to_seller,
    sum(logistics_full - log_to_wb - log_to_seller) AS log_sales,
    sum((sales_op - return_op) - (sales_spp - return_spp)) AS spp,
    sum(log_to_client_sales + log_to_client_cancel) AS orders, sum(penalty) AS penalty, sum(comission) AS comission
  FROM wb_finance WHERE date_sales BETWEEN DATE '2025-05-12' AND DATE '2025-05-18'
  GROUP BY 1, 2
),
acc_p_p AS (
  SELECT page_id, organization_id, unnest(from_json(j -> '$.report', '[{"nmID":"BIGINT","total":"DOUBLE","giCreateDate":"VARCHAR"}]')) AS r
  FROM pages WHERE endpoint = 'wb_acceptance' AND json_type(j -> '$.report') = 'ARRAY'
), flat_acc_p_p AS (
  SELECT page_id, organization_id, r.nmID AS nm_id, r.total AS total,
         CASE WHEN regexp_full_match(r.giCreateDate, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(r.giCreateDate, '%Y-%m-%d') AS DATE) END AS gi_create_date
  FROM acc_p_p
), acc_sku_p AS (SELECT nm_id, CASE organization_id WHEN 12 THEN 'Организация 1' WHEN 13 THEN 'Организация 2' WHEN 14 THEN 'Организация 3' WHEN 16 THEN 'Организация 4' WHEN 49 THEN 'Организация 5' END AS organization, sum(total) AS intake_actual
  FROM flat_acc_p_p WHERE gi_create_date BETWEEN DATE '2025-05-12' AND DATE '2025-05-18' GROUP BY 1, 2),
wb_ads_p AS (
  SELECT nm_id, CAST(sum(internal_ads_sum) AS DOUBLE) AS internal_ads FROM ads_daily_p WHERE stat_date BETWEEN DATE '2025-05-12' AND DATE '2025-05-18' GROUP BY 1
), j1_p AS (
  SELECT coalesce(fin_p.sku, fa.nm_id) AS sku, fin_p.*, fa.transit, fa.intake AS intake_alloc, fa.storage
  FROM fin_p FULL JOIN fee_alloc_p fa ON fin_p.sku = fa.nm_id
), j2_p AS (SELECT coalesce(j1_p.sku, a.nm_id) AS sku2, j1_p.* EXCLUDE (sku), a.internal_ads FROM j1_p FULL JOIN wb_ads_p a ON j1_p.sku = a.nm_id),
j3_p AS (SELECT j2_p.*, e.external_ads + e.bloggers + e.giveaways AS external_total FROM j2_p LEFT JOIN ext_p e ON j2_p.sku2 = e.sku),
j4_p AS (SELECT coalesce(j3_p.sku2, s.nm_id) AS sku3, j3_p.* EXCLUDE (sku2), s.closing_stock FROM j3_p FULL JOIN (SELECT nm_id, closing_stock FROM stock_sum_p) s ON j3_p.sku2 = s.nm_id),
j5_p AS (SELECT j4_p.*, s.average_stock FROM j4_p LEFT JOIN (SELECT nm_id, average_stock FROM stock_sum_p) s ON j4_p.sku3 = s.nm_id),
j5b_p AS (SELECT j5_p.*, q.intake_actual FROM j5_p LEFT JOIN acc_sku_p q ON j5_p.sku3 = q.nm_id AND j5_p.organization_id IS NOT DISTINCT FROM q.organization),
j6_p AS (SELECT j5b_p.*, c.organization AS cat_org, c.subject, c.subcategory, c.vendor_code, c.manager
       FROM j5b_p LEFT JOIN catalog c ON j5b_p.sku3 = c.nm_id),
rows__p AS (
  SELECT sku3 AS sku, coalesce(organization_id, cat_org) AS organization, subject, subcategory, vendor_code AS article,
    coalesce(manager, 'нет менеджера') AS manager,
    coalesce(orders, 0) AS orders, coalesce(sales_count, 0) AS sales_count, coalesce(sales_with_return, 0) AS sales_with_return,
    coalesce(return_count, 0) AS return_count, coalesce(revenue_spp, 0) AS revenue_spp, coalesce(sales_spp, 0) AS sales,
    coalesce(return_spp, 0) AS "return", coalesce(spp, 0) AS discount, coalesce(comission, 0) AS commission,
    coalesce(penalty, 0) AS penalty, coalesce(log_to_seller, 0) AS return_logistics,
    coalesce(log_to_wb, 0) + coalesce(transit, 0) AS inbound_logistics, coalesce(log_sales, 0) AS sales_logistics,
    coalesce(storage, 0) AS storage, coalesce(intake_actual, 0) AS intake, coalesce(internal_ads, 0) AS internal_ads,
    coalesce(closing_stock, 0) AS closing_stock, coalesce(revenue_op, 0) AS revenue_op,
    coalesce(average_stock, 0) AS average_stock, coalesce(external_total, 0) AS external_ads
  FROM j6_p
), wtot_p AS (SELECT coalesce(sum(CASE WHEN sku = 0 THEN penalty END), 0) AS pool, sum(revenue_spp) AS total FROM rows__p),
wb_report_p AS (
  SELECT 'WB' AS channel, organization, subject, subcategory, article, CAST(sku AS VARCHAR) AS sku, manager, orders,
    sales_count, sales_with_return, return_count, revenue_spp, sales, "return", discount, commission,
    penalty + CASE WHEN tot_p.total = 0 THEN 0 ELSE revenue_spp / tot_p.total END * tot_p.pool AS penalties,
    return_logistics, inbound_logistics, sales_logistics, storage, intake, internal_ads, closing_stock, revenue_op,
    average_stock, external_ads
  FROM rows__p, wtot_p tot_p WHERE sku IS DISTINCT FROM 0
),
ledger_p AS (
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
  FROM oz_ledger WHERE accrual_date BETWEEN DATE '2025-05-12' AND DATE '2025-05-18' GROUP BY 1, 2, 3
),
ozd_p AS (
  SELECT CAST(created_at AS DATE) AS day, organization_id, item_code AS article,
         sum(promised_amount + free_to_sell_amount + reserved_amount) AS remains
  FROM oz_stock WHERE CAST(created_at AS DATE) >= DATE '2025-05-12' GROUP BY 1, 2, 3
), oz_close_p AS (SELECT article, sum(remains) AS closing_stock FROM ozd_p WHERE day = DATE '2025-05-18' GROUP BY 1),
oz_avg_p AS (SELECT article, avg(r) AS average_stock FROM (SELECT day, article, sum(remains) AS r FROM ozd_p
           WHERE day BETWEEN DATE '2025-05-12' AND DATE '2025-05-18' GROUP BY 1, 2) GROUP BY 1),
oz_ads_p AS (SELECT sku, coalesce(sum(amount), 0) AS internal_ads FROM sheets
           WHERE sheet = 'oz_ads' AND sku IS NOT NULL AND run_day BETWEEN DATE '2025-05-12' AND DATE '2025-05-18' GROUP BY 1),
oz_cat_p AS (SELECT DISTINCT seller_article AS cat_article, organization AS cat_org FROM oz_products),
a1_p AS (SELECT coalesce(l.article, c.article) AS article, coalesce(l.sku, 0) AS sku, l.organization,
              l.orders, l.sales_count, l.return_count, l.sales_with_return, l.sales_op, l.return_op, l.revenue_op, l.sales_spp, l.return_spp, l.revenue_spp, l.commission, l.discount, l.inbound_logistics, l.return_logistics, l.sales_logistics, l.other_services, l.storage, l.reviews, l.promotion, c.closing_stock
       FROM ledger_p l FULL JOIN oz_close_p c ON l.article = c.article),
a2_p AS (SELECT a1_p.*, v.average_stock FROM a1_p LEFT JOIN oz_avg_p v ON a1_p.article = v.article),
a3_p AS (SELECT a2_p.article, coalesce(a2_p.sku, d.sku) AS sku, a2_p.organization, a2_p.orders, a2_p.sales_count, a2_p.return_count, a2_p.sales_with_return, a2_p.sales_op, a2_p.return_op, a2_p.revenue_op, a2_p.sales_spp, a2_p.return_spp, a2_p.revenue_spp, a2_p.commission, a2_p.discount, a2_p.inbound_logistics, a2_p.return_logistics, a2_p.sales_logistics, a2_p.other_services, a2_p.storage, a2_p.reviews, a2_p.promotion,
              a2_p.closing_stock, a2_p.average_stock, d.internal_ads
       FROM a2_p FULL JOIN oz_ads_p d ON a2_p.sku = d.sku),
a4_p AS (SELECT a3_p.*, k.cat_org FROM a3_p LEFT JOIN oz_cat_p k ON a3_p.article = k.cat_article),
art_p AS (
  SELECT coalesce(article, '0') AS article, coalesce(organization, cat_org, '0') AS organization,
    sum(coalesce(CAST(orders AS DOUBLE), 0)) AS orders, sum(coalesce(CAST(sales_count AS DOUBLE), 0)) AS sales_count, sum(coalesce(CAST(return_count AS DOUBLE), 0)) AS return_count, sum(coalesce(CAST(sales_with_return AS DOUBLE), 0)) AS sales_with_return, sum(coalesce(CAST(sales_op AS DOUBLE), 0)) AS sales_op, sum(coalesce(CAST(return_op AS DOUBLE), 0)) AS return_op, sum(coalesce(CAST(revenue_op AS DOUBLE), 0)) AS revenue_op, sum(coalesce(CAST(sales_spp AS DOUBLE), 0)) AS sales_spp, sum(coalesce(CAST(return_spp AS DOUBLE), 0)) AS return_spp, sum(coalesce(CAST(revenue_spp AS DOUBLE), 0)) AS revenue_spp, sum(coalesce(CAST(commission AS DOUBLE), 0)) AS commission, sum(coalesce(CAST(discount AS DOUBLE), 0)) AS discount, sum(coalesce(CAST(inbound_logistics AS DOUBLE), 0)) AS inbound_logistics, sum(coalesce(CAST(return_logistics AS DOUBLE), 0)) AS return_logistics, sum(coalesce(CAST(sales_logistics AS DOUBLE), 0)) AS sales_logistics, sum(coalesce(CAST(other_services AS DOUBLE), 0)) AS other_services, sum(coalesce(CAST(storage AS DOUBLE), 0)) AS storage, sum(coalesce(CAST(reviews AS DOUBLE), 0)) AS reviews, sum(coalesce(CAST(promotion AS DOUBLE), 0)) AS promotion, sum(coalesce(CAST(internal_ads AS DOUBLE), 0)) AS internal_ads, sum(coalesce(CAST(closing_stock AS DOUBLE), 0)) AS closing_stock, sum(coalesce(CAST(average_stock AS DOUBLE), 0)) AS average_stock
  FROM a4_p GROUP BY 1, 2
), tot_p AS (
  SELECT sum(revenue_op) AS rev, sum(average_stock) AS st, sum(reviews) AS rv, sum(other_services) AS ot,
         sum(return_logistics) AS rl, sum(inbound_logistics) AS il FROM art_p
), org_tot_p AS (SELECT organization, sum(average_stock) AS st, sum(storage) AS sg FROM art_p GROUP BY 1),
realloc_p AS (
  SELECT art_p.* REPLACE (
    CASE WHEN tot_p.rev = 0 THEN 0 ELSE art_p.revenue_op / tot_p.rev END * tot_p.rv AS reviews,
    CASE WHEN o.st = 0 THEN 0 ELSE art_p.average_stock / o.st END * o.sg AS storage,
    CASE WHEN tot_p.st = 0 THEN 0 ELSE art_p.average_stock / tot_p.st END * tot_p.ot AS other_services,
    CASE WHEN tot_p.st = 0 THEN 0 ELSE art_p.average_stock / tot_p.st END * tot_p.rl AS return_logistics,
    CASE WHEN tot_p.st = 0 THEN 0 ELSE art_p.average_stock / tot_p.st END * tot_p.il AS inbound_logistics)
  FROM art_p, tot_p, org_tot_p o WHERE o.organization = art_p.organization
), colour_p AS (
  SELECT CASE WHEN strpos(article, '-') > 0 THEN regexp_replace(article, '-[^-]*$', '') ELSE article END AS colour_article,
         organization, sum(orders) AS orders, sum(sales_count) AS sales_count, sum(return_count) AS return_count, sum(sales_with_return) AS sales_with_return, sum(sales_op) AS sales_op, sum(return_op) AS return_op, sum(revenue_op) AS revenue_op, sum(sales_spp) AS sales_spp, sum(return_spp) AS return_spp, sum(revenue_spp) AS revenue_spp, sum(commission) AS commission, sum(discount) AS discount, sum(inbound_logistics) AS inbound_logistics, sum(return_logistics) AS return_logistics, sum(sales_logistics) AS sales_logistics, sum(other_services) AS other_services, sum(storage) AS storage, sum(reviews) AS reviews, sum(promotion) AS promotion, sum(internal_ads) AS internal_ads, sum(closing_stock) AS closing_stock, sum(average_stock) AS average_stock
  FROM realloc_p GROUP BY 1, 2
), oz_report_p AS (SELECT 'OZ' AS channel, * FROM colour_p WHERE colour_article IS DISTINCT FROM 'нет'),
summary_p AS (
  SELECT channel, organization, article, sales - "return" + discount AS revenue_our_price, sales - "return" AS revenue_netto,
    sales_with_return AS net_units,
    (sales - "return") * (CASE organization WHEN 'Организация 1' THEN 0.07 WHEN 'Организация 5' THEN 0.11 WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05) AS tax,
    discount + commission + return_logistics + inbound_logistics + sales_logistics + storage + intake + penalties AS expenses,
    internal_ads AS ads
  FROM wb_report_p
  UNION ALL
  SELECT channel, organization, colour_article, revenue_op, revenue_spp, sales_with_return,
    revenue_spp * (CASE organization WHEN 'Организация 4' THEN 0.07 WHEN 'Организация 5' THEN 0.11 WHEN 'Организация 3' THEN 0.04 ELSE 0.02 END + 0.05),
    commission + storage + other_services + return_logistics + inbound_logistics + sales_logistics,
    internal_ads + reviews + promotion
  FROM oz_report_p
)
, cs AS (SELECT channel, organization, article, sum(revenue_our_price) AS revenue_our_price, sum(revenue_netto) AS revenue_netto, sum(net_units) AS net_units, sum(tax) AS tax, sum(expenses) AS expenses, sum(ads) AS ads FROM summary_c GROUP BY 1, 2, 3),
ps AS (SELECT channel, organization, article, sum(revenue_our_price) AS revenue_our_price, sum(revenue_netto) AS revenue_netto, sum(net_units) AS net_units, sum(tax) AS tax, sum(expenses) AS expenses, sum(ads) AS ads FROM summary_p GROUP BY 1, 2, 3)
SELECT coalesce(cs.channel, ps.channel) AS channel, coalesce(cs.organization, ps.organization) AS organization,
  coalesce(cs.article, ps.article) AS article, cs.revenue_our_price AS current_revenue_our_price, cs.revenue_netto AS current_revenue_netto, cs.net_units AS current_net_units, cs.tax AS current_tax, cs.expenses AS current_expenses, cs.ads AS current_ads, ps.revenue_our_price AS past_revenue_our_price, ps.revenue_netto AS past_revenue_netto, ps.net_units AS past_net_units, ps.tax AS past_tax, ps.expenses AS past_expenses, ps.ads AS past_ads
FROM cs FULL JOIN ps ON cs.channel IS NOT DISTINCT FROM ps.channel AND cs.organization IS NOT DISTINCT FROM ps.organization
  AND cs.article IS NOT DISTINCT FROM ps.article
