-- distinct catalogue rows whose price does not exceed their cost
SELECT DISTINCT product_id, price, cost, price - cost AS margin
FROM shop_products WHERE price IS NOT NULL AND cost IS NOT NULL AND price <= cost
