SELECT CAST(date_trunc('week', date_sales) AS DATE) AS week_start,
  count(*) FILTER (loaded_at >= TIMESTAMP '2025-03-01') AS new_lines,
  count(*) FILTER (loaded_at >= TIMESTAMP '2025-03-01') > 0 AS rebuilt,
  coalesce(sum(sales_spp - return_spp) FILTER (loaded_at < TIMESTAMP '2025-03-01'), 0) AS revenue_before,
  coalesce(sum(sales_spp - return_spp), 0) AS revenue_after
FROM wb_finance
GROUP BY 1
