-- staged children whose non-null reference has no staged parent
SELECT DISTINCT 'shop_transactions', t.transaction_id, 'customer_id', t.customer_id
FROM shop_transactions t
WHERE t.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = t.customer_id)
UNION
SELECT DISTINCT 'shop_transaction_items', i.item_id, 'transaction_id', i.transaction_id
FROM shop_transaction_items i
WHERE i.transaction_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_transactions t WHERE t.transaction_id = i.transaction_id)
UNION
SELECT DISTINCT 'shop_transaction_items', i.item_id, 'product_id', i.product_id
FROM shop_transaction_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
