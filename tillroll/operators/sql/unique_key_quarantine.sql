-- key and email values held by several distinct collapsed rows
WITH c AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM shop_customers),
p AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM shop_products),
t AS (SELECT DISTINCT * EXCLUDE (loaded_at, batch_id) FROM shop_transactions),
i AS (SELECT DISTINCT * EXCLUDE (loaded_at, batch_id) FROM shop_transaction_items)
SELECT 'shop_customers', 'customer_id', customer_id, count(*) FROM c WHERE customer_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'shop_customers', 'email', email, count(*) FROM c WHERE email IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'shop_products', 'product_id', product_id, count(*) FROM p WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'shop_transactions', 'transaction_id', transaction_id, count(*) FROM t WHERE transaction_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL
SELECT 'shop_transaction_items', 'item_id', item_id, count(*) FROM i WHERE item_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
