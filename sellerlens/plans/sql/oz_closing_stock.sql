SELECT item_code AS article, sum(promised_amount + free_to_sell_amount + reserved_amount) AS closing_stock
FROM oz_stock WHERE CAST(created_at AS DATE) = DATE '2025-05-18'
GROUP BY 1
