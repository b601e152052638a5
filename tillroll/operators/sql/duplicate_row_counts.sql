-- surplus rows repeating another row exactly, per table
SELECT 'shop_customers' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS duplicate_rows FROM shop_customers
UNION ALL SELECT 'shop_products', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)) FROM shop_products
UNION ALL SELECT 'shop_transactions', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_transactions)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_transactions)) FROM shop_transactions
UNION ALL SELECT 'shop_transaction_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_transaction_items)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_transaction_items)) FROM shop_transaction_items
UNION ALL SELECT 'customer_changes_feed', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_changes_feed)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_changes_feed)) FROM customer_changes_feed
UNION ALL SELECT 'product_changes_feed', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_changes_feed)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_changes_feed)) FROM product_changes_feed
