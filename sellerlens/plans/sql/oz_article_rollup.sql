WITH sheets AS (
  SELECT sheet, organization, run_date, sku, amount, note, CASE WHEN sheet = 'oz_ads' THEN (CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END) ELSE coalesce(CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{2}') THEN CAST(try_strptime(substr(t, 1, 6) || '20' || substr(t, 7, 2), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END) END AS run_day
  FROM (SELECT *, regexp_replace(run_date, '^\s+|\s+$', '', 'g') AS t FROM marketing_spend)
),
pages AS (SELECT page_id, endpoint, organization_id, body, try_cast(body AS JSON) AS j FROM api_pages),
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
), oz_report AS (SELECT 'OZ' AS channel, * FROM colour WHERE colour_article IS DISTINCT FROM 'нет')
SELECT * FROM art
