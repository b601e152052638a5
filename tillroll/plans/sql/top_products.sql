-- star: top ten products by revenue, ties by product id
SELECT f.product_id, d.product_name, d.category,
       count(*) AS times_sold,
       sum(f.line_total) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(((2 * CAST(sum(f.unit_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(16,2)) AS avg_price
FROM fact f JOIN dim_products d USING (product_id)
GROUP BY f.product_id, d.product_name, d.category
ORDER BY total_revenue DESC, f.product_id
LIMIT 10
