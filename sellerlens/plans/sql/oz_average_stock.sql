WITH d AS (
  SELECT CAST(created_at AS DATE) AS day, item_code AS article,
         sum(promised_amount + free_to_sell_amount + reserved_amount) AS remains
  FROM oz_stock WHERE CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
  GROUP BY 1, 2
)
SELECT article, avg(remains) AS average_stock FROM d GROUP BY article
