-- newest visible load per staged table and whether it is older than 25 hours on 2025-01-01
WITH n AS (
  SELECT 'shop_customers' AS table_name, max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00') AS newest_load FROM shop_customers
  UNION ALL SELECT 'shop_products', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00') FROM shop_products
  UNION ALL SELECT 'shop_transactions', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00') FROM shop_transactions
  UNION ALL SELECT 'shop_transaction_items', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00') FROM shop_transaction_items
)
SELECT table_name, newest_load,
       CAST(date_diff('microsecond', newest_load, TIMESTAMP '2025-01-01 00:00:00') AS DOUBLE) / 3.6e9 AS age_hours,
       newest_load IS NULL OR CAST(date_diff('microsecond', newest_load, TIMESTAMP '2025-01-01 00:00:00') AS DOUBLE) / 3.6e9 > 25 AS is_stale
FROM n
