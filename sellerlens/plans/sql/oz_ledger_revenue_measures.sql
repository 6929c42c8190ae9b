SELECT coalesce(article, '0') AS article, coalesce(sku, 0) AS sku, organization,
  sum(CASE WHEN accrual_type IN ('Логистика', 'Обратная логистика') THEN quantity ELSE 0 END)::DOUBLE AS orders,
  sum(CASE WHEN accrual_type = 'Выручка' THEN quantity ELSE 0 END)::DOUBLE AS sales_count,
  sum(CASE WHEN accrual_type = 'Возврат выручки' THEN quantity ELSE 0 END)::DOUBLE AS return_count,
  sum(CASE WHEN accrual_type = 'Выручка' THEN quantity WHEN accrual_type = 'Возврат выручки' THEN -quantity ELSE 0 END)::DOUBLE AS sales_with_return,
  sum(CASE WHEN accrual_type = 'Выручка' OR (service_group = 'Продажи' AND accrual_type IN ('Баллы за скидки', 'Программы партнёров')) THEN amount ELSE 0 END) AS sales_op,
  sum(CASE WHEN accrual_type = 'Возврат выручки' OR (service_group = 'Возвраты' AND accrual_type IN ('Баллы за скидки', 'Программы партнёров')) THEN -amount ELSE 0 END) AS return_op,
  sum(CASE WHEN accrual_type IN ('Выручка', 'Возврат выручки', 'Баллы за скидки', 'Программы партнёров') THEN amount ELSE 0 END) AS revenue_op,
  sum(CASE WHEN accrual_type = 'Выручка' OR (service_group = 'Продажи' AND accrual_type = 'Программы партнёров') THEN amount ELSE 0 END) AS sales_spp,
  sum(CASE WHEN accrual_type = 'Возврат выручки' OR (service_group = 'Возвраты' AND accrual_type = 'Программы партнёров') THEN -amount ELSE 0 END) AS return_spp,
  sum(CASE WHEN accrual_type IN ('Выручка', 'Возврат выручки', 'Программы партнёров') THEN amount ELSE 0 END) AS revenue_spp
FROM oz_ledger
WHERE accrual_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
GROUP BY 1, 2, 3
