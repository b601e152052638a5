-- staged children whose reference matches no staged parent (null reference included)
SELECT 'shop_transactions' AS table_name, 'invalid_customer_in_transactions' AS rule, count(*) AS violations
FROM shop_transactions t WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = t.customer_id)
UNION ALL
SELECT 'shop_transaction_items', 'invalid_transaction_in_items', count(*)
FROM shop_transaction_items i WHERE NOT EXISTS (SELECT 1 FROM shop_transactions t WHERE t.transaction_id = i.transaction_id)
UNION ALL
SELECT 'shop_transaction_items', 'invalid_product_in_items', count(*)
FROM shop_transaction_items i WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
