-- star: orders, spend, spend per order and last purchase per customer
SELECT customer_id, count(DISTINCT transaction_id) AS total_transactions,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS total_spent,
       CAST(((2 * CAST(sum(line_total) * 100 AS HUGEINT) + count(DISTINCT transaction_id))
             // (2 * count(DISTINCT transaction_id))) / 100 AS DECIMAL(22,2)) AS avg_order_value,
       max(sale_date) AS last_purchase_date
FROM fact GROUP BY customer_id
