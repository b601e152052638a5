-- key values held by two or more staged rows, nulls one value
SELECT 'shop_customers' AS table_name, 'customer_id' AS key_column,
       (SELECT count(*) FROM (SELECT customer_id FROM shop_customers GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_keys
UNION ALL SELECT 'shop_products', 'product_id',
       (SELECT count(*) FROM (SELECT product_id FROM shop_products GROUP BY product_id HAVING count(*) > 1))
UNION ALL SELECT 'shop_transactions', 'transaction_id',
       (SELECT count(*) FROM (SELECT transaction_id FROM shop_transactions GROUP BY transaction_id HAVING count(*) > 1))
UNION ALL SELECT 'shop_transaction_items', 'item_id',
       (SELECT count(*) FROM (SELECT item_id FROM shop_transaction_items GROUP BY item_id HAVING count(*) > 1))
