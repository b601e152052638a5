-- star: top twenty customers by spend
SELECT f.customer_id, c.full_name, c.email, count(*) AS transaction_count,
       sum(f.line_total) AS total_spent,
       CAST(((2 * CAST(sum(f.line_total) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(16,2)) AS avg_order_value,
       CAST(DATE '2025-01-01' - c.registration_date AS INTEGER) AS days_since_registration
FROM fact f JOIN dim_customers c USING (customer_id)
GROUP BY f.customer_id, c.full_name, c.email, c.registration_date
ORDER BY total_spent DESC, f.customer_id
LIMIT 20
