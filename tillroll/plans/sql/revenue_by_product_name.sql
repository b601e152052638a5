-- star: revenue per exact product name, largest first
SELECT d.product_name, CAST(sum(f.line_total) AS DECIMAL(22,2)) AS total_revenue
FROM fact f JOIN dim_products d USING (product_id)
GROUP BY d.product_name ORDER BY total_revenue DESC, d.product_name NULLS LAST
