-- star: buyers, lines and revenue per current customer state
SELECT c.state, count(DISTINCT f.customer_id) AS unique_customers, count(*) AS transaction_count,
       CAST(sum(f.line_total) AS DECIMAL(22,2)) AS state_revenue,
       CAST(((2 * CAST(sum(f.line_total) * 100 AS HUGEINT) + count(DISTINCT f.customer_id))
             // (2 * count(DISTINCT f.customer_id))) / 100 AS DECIMAL(22,2)) AS revenue_per_customer
FROM fact f JOIN dim_customers c USING (customer_id)
GROUP BY c.state
ORDER BY state_revenue DESC, c.state NULLS LAST
