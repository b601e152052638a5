-- star: revenue, buyers and profit per current customer state
SELECT c.state, CAST(sum(f.line_total) AS DECIMAL(22,2)) AS total_revenue,
       count(DISTINCT f.customer_id) AS total_customers, CAST(sum(f.profit) AS DECIMAL(22,2)) AS profit
FROM fact f JOIN dim_customers c USING (customer_id)
GROUP BY c.state
