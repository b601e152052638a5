-- star: customers, profit and revenue per current customer state, largest first
SELECT c.state, count(DISTINCT f.customer_id) AS total_customers, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit,
       CAST(sum(f.line_total) AS DECIMAL(22,2)) AS total_revenue
FROM fact f JOIN dim_customers c USING (customer_id)
GROUP BY c.state ORDER BY total_revenue DESC, c.state NULLS LAST
