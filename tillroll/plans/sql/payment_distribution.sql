-- star: lines and revenue per payment method with shares of all sales
WITH m AS (
  SELECT payment_method_name, count(*) AS transaction_count, sum(line_total) AS total_revenue
  FROM fact GROUP BY payment_method_name
), t AS (
  SELECT sum(transaction_count) AS all_lines, CAST(sum(total_revenue) * 100 AS HUGEINT) AS all_cents FROM m
)
SELECT payment_method_name,
       CASE WHEN payment_method_name = 'Cash on Delivery' THEN 'Offline' ELSE 'Online' END AS payment_type,
       transaction_count, total_revenue,
       CAST(((2 * CAST(transaction_count AS HUGEINT) * 10000 + all_lines) // (2 * all_lines)) / 100
            AS DECIMAL(10,2)) AS pct_transactions,
       CAST(((2 * CAST(total_revenue * 100 AS HUGEINT) * 10000 + all_cents) // (2 * all_cents)) / 100
            AS DECIMAL(10,2)) AS pct_revenue
FROM m, t
ORDER BY total_revenue DESC, payment_method_name
