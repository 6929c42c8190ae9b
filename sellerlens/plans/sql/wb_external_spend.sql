WITH s AS (SELECT *, regexp_replace(run_date, '^\s+|\s+$', '', 'g') AS t FROM marketing_spend
           WHERE sheet IN ('external_ads', 'bloggers', 'giveaways')),
p AS (SELECT sheet, sku, amount, (CASE WHEN sheet = 'oz_ads' THEN (CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END) ELSE coalesce(CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{2}') THEN CAST(try_strptime(substr(t, 1, 6) || '20' || substr(t, 7, 2), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END) END) + INTERVAL 7 DAY AS eff FROM s)
SELECT sku, coalesce(sum(amount) FILTER (WHERE sheet = 'external_ads'), 0) AS external_ads,
       coalesce(sum(amount) FILTER (WHERE sheet = 'bloggers'), 0) AS bloggers,
       coalesce(sum(amount) FILTER (WHERE sheet = 'giveaways'), 0) AS giveaways,
       coalesce(sum(amount) FILTER (WHERE sheet = 'external_ads'), 0) + coalesce(sum(amount) FILTER (WHERE sheet = 'bloggers'), 0)
         + coalesce(sum(amount) FILTER (WHERE sheet = 'giveaways'), 0) AS external_total
FROM p WHERE sku IS NOT NULL AND CAST(eff AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
GROUP BY sku
