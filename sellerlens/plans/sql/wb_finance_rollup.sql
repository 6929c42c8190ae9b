SELECT organization_id, sku,
  sum(sales_spp) AS sales_spp, sum(return_spp) AS return_spp, sum(sales_spp) AS sales, sum(return_spp) AS "return",
  sum(sales_spp - return_spp) AS revenue_spp, sum(sales_op) AS sales_op, sum(return_op) AS return_op,
  sum(sales_op - return_op) AS revenue_op, sum(sales_count) AS sales_count, sum(return_count) AS return_count,
  sum(sales_count - return_count) AS sales_with_return, sum(logistics_full) AS logistics_full,
  sum(log_to_wb) AS log_to_wb, sum(log_to_seller) AS log_to_seller, sum(log_to_wb_count) AS log_to_wb_count,
  sum(log_to_seller_count) AS log_to_seller_count, sum(log_to_client_sales) AS log_to_client_sales,
  sum(log_to_client_cancel) AS log_to_client_cancel, sum(log_from_client_return) AS log_from_client_return,
  sum(log_from_client_cancel) AS log_from_client_cancel,
  sum(logistics_full - log_to_wb - log_to_seller) AS log_sales,
  sum((sales_op - return_op) - (sales_spp - return_spp)) AS spp,
  sum(log_to_client_sales + log_to_client_cancel) AS orders, sum(penalty) AS penalty,
  sum(wb_compensations) AS wb_compensations, sum(comission) AS comission
FROM wb_finance
WHERE date_sales BETWEEN DATE '2025-01-01' AND DATE '2025-05-18'
GROUP BY organization_id, sku
