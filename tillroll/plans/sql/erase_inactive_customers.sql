-- rows and personal values of customers without any activity since 2024
WITH seen AS (
  SELECT customer_id, registration_date AS d FROM shop_customers
  UNION ALL SELECT customer_id, transaction_date FROM shop_transactions
  UNION ALL SELECT customer_id, changed_at::DATE FROM customer_changes_feed
  UNION ALL SELECT customer_id, changed_at::DATE FROM customer_changes_feed_2
),
inactive AS (
  SELECT customer_id FROM seen WHERE customer_id IS NOT NULL
  GROUP BY 1 HAVING coalesce(max(d) < DATE '2024-01-01', true)
),
cells AS (
  SELECT 'shop_customers' AS table_name, customer_id, [first_name, last_name, email, phone] AS personal FROM shop_customers
  UNION ALL SELECT 'shop_transactions', customer_id, [shipping_address] FROM shop_transactions
  UNION ALL SELECT 'customer_changes_feed', customer_id, [first_name, last_name, email, phone] FROM customer_changes_feed
  UNION ALL SELECT 'customer_changes_feed_2', customer_id, [first_name, last_name, email, phone] FROM customer_changes_feed_2
)
SELECT table_name, count(*) AS row_count, count(i.customer_id) AS rows_inactive,
       coalesce(sum(list_count(personal)) FILTER (i.customer_id IS NOT NULL), 0)::BIGINT AS values_erased
FROM cells LEFT JOIN inactive i USING (customer_id)
GROUP BY table_name
