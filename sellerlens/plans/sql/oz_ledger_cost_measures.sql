SELECT coalesce(article, '0') AS article, coalesce(sku, 0) AS sku, organization,
  sum(CASE WHEN service_group = 'Вознаграждение Ozon' OR accrual_type = 'Эквайринг' THEN -amount ELSE 0 END) AS commission,
  sum(CASE WHEN accrual_type = 'Баллы за скидки' THEN amount ELSE 0 END) AS discount,
  sum(CASE WHEN accrual_type = 'Кросс-докинг' THEN -amount ELSE 0 END) AS inbound_logistics,
  sum(CASE WHEN accrual_type IN ('Вывоз товара со склада силами Ozon: Доставка курьером', 'Доставка возвратов до склада продавца силами Ozon') THEN -amount ELSE 0 END) AS return_logistics,
  sum(CASE WHEN service_group = 'Услуги доставки' OR (service_group = 'Услуги агентов' AND accrual_type IN ('Последняя миля', 'Последняя миля - отмена начисления')) THEN -amount ELSE 0 END) AS sales_logistics,
  sum(CASE WHEN service_group IN ('Другие услуги', 'Компенсации и декомпенсации', 'Прочие начисления')
            OR (service_group = 'Услуги агентов' AND coalesce(accrual_type NOT IN ('Эквайринг', 'Последняя миля', 'Последняя миля - отмена начисления'), true)) THEN -amount ELSE 0 END) AS other_services,
  sum(CASE WHEN service_group = 'Услуги FBO' AND coalesce(accrual_type NOT IN ('Кросс-докинг', 'Вывоз товара со склада силами Ozon: Доставка курьером', 'Доставка возвратов до склада продавца силами Ozon'), true) THEN -amount ELSE 0 END) AS storage,
  sum(CASE WHEN accrual_type IN ('Баллы за отзывы', 'Приобретение отзывов на платформе') THEN -amount ELSE 0 END) AS reviews,
  sum(CASE WHEN service_group = 'Продвижение и реклама' AND coalesce(accrual_type NOT IN ('Баллы за отзывы', 'Приобретение отзывов на платформе', 'Трафареты', 'Продвижение в поиске', 'Вывод в топ'), true) THEN -amount ELSE 0 END) AS promotion
FROM oz_ledger
WHERE accrual_date BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
GROUP BY 1, 2, 3
