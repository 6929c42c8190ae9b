SELECT date, sku, sales_count - return_count AS sales_with_return, price * spp AS price_spp,
  price * sales_count AS sales, price * return_count AS "return", price * spp * sales_count AS sales_spp,
  price * spp * return_count AS return_spp, (sales_count - return_count) * price AS revenue,
  (sales_count - return_count) * (price * spp) AS revenue_spp, 0.25 - spp AS real_commission,
  CAST(weekofyear(date) AS INTEGER) AS week
FROM daily_sales
