WITH s AS (SELECT *, regexp_replace(run_date, '^\s+|\s+$', '', 'g') AS t FROM marketing_spend),
p AS (SELECT sheet, sku, amount, (CASE WHEN sheet = 'oz_ads' THEN (CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END) ELSE coalesce(CASE WHEN regexp_full_match(t, '\d{2}\.\d{2}\.\d{4}') THEN CAST(try_strptime(t, '%d.%m.%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{2}/\d{2}/\d{2}') THEN CAST(try_strptime(substr(t, 1, 6) || '20' || substr(t, 7, 2), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE) END) END) IS NOT NULL AS valid FROM s)
SELECT sheet, count(*) AS rows, count(*) FILTER (WHERE valid AND sku IS NOT NULL) AS loaded,
       count(*) FILTER (WHERE NOT valid) AS bad_date, count(*) FILTER (WHERE valid AND sku IS NULL) AS no_sku,
       coalesce(sum(amount) FILTER (WHERE valid AND sku IS NOT NULL), 0) AS amount_loaded
FROM p GROUP BY sheet
