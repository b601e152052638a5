-- staged rows outside the valid range of price, cost, quantity or discount
SELECT 'shop_products' AS table_name, 'negative_price' AS rule, count(*) FILTER (WHERE price <= 0) AS violations FROM shop_products
UNION ALL SELECT 'shop_products', 'negative_cost', count(*) FILTER (WHERE cost <= 0) FROM shop_products
UNION ALL SELECT 'shop_transaction_items', 'invalid_quantity', count(*) FILTER (WHERE quantity <= 0) FROM shop_transaction_items
UNION ALL SELECT 'shop_transaction_items', 'invalid_discount',
       count(*) FILTER (WHERE discount_percentage < 0 OR discount_percentage > 100) FROM shop_transaction_items
