SELECT CAST(created_at AS DATE) AS day, organization_id, item_code AS article,
       sum(promised_amount + free_to_sell_amount + reserved_amount) AS remains
FROM oz_stock WHERE CAST(created_at AS DATE) >= DATE '2025-01-01'
GROUP BY 1, 2, 3
