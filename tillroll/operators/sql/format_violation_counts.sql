-- ids and emails breaking the expected text formats
SELECT 'shop_customers' AS table_name, 'email_missing_at' AS rule,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT contains(email, '@')) AS violations FROM shop_customers
UNION ALL SELECT 'shop_customers', 'customer_id_prefix', count(*) FILTER (WHERE NOT starts_with(customer_id, 'CUST')) FROM shop_customers
UNION ALL SELECT 'shop_customers', 'customer_id_length', count(*) FILTER (WHERE length(customer_id) <> 14) FROM shop_customers
UNION ALL SELECT 'shop_products', 'product_id_prefix', count(*) FILTER (WHERE NOT starts_with(product_id, 'PROD')) FROM shop_products
UNION ALL SELECT 'shop_transactions', 'transaction_id_prefix', count(*) FILTER (WHERE NOT starts_with(transaction_id, 'TXN')) FROM shop_transactions
UNION ALL SELECT 'shop_transaction_items', 'item_id_prefix', count(*) FILTER (WHERE NOT starts_with(item_id, 'ITEM')) FROM shop_transaction_items
