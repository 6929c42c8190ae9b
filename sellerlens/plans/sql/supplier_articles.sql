SELECT DISTINCT c.name AS supplier_name, CAST(m.marketplace_article AS VARCHAR) AS sku, m.marketplace
FROM supplier_products s
LEFT JOIN counterparties c USING (counterparty_id)
LEFT JOIN market_articles m ON m.product_id = s.product_id
WHERE s.supplier_article <> ''
