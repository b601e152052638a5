-- star: fifteen most profitable products
SELECT f.product_id, d.product_name, d.category,
       sum(f.line_total) AS product_revenue, sum(f.profit) AS product_profit,
       CAST(sign(sum(f.profit)) * ((2 * abs(CAST(sum(f.profit) * 100 AS HUGEINT)) * 10000
             + CAST(sum(f.line_total) * 100 AS HUGEINT)) // (2 * CAST(sum(f.line_total) * 100 AS HUGEINT))) / 100
            AS DECIMAL(10,2)) AS profit_margin_pct,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(((2 * CAST(sum(f.unit_price) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(16,2)) AS avg_selling_price
FROM fact f JOIN dim_products d USING (product_id)
GROUP BY f.product_id, d.product_name, d.category
ORDER BY product_profit DESC, f.product_id
LIMIT 15
