-- star: revenue, units and margin of every product sold
SELECT f.product_id, d.product_name, d.category, sum(f.line_total) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS units_sold,
       CAST(sign(sum(f.profit)) * ((2 * abs(CAST(sum(f.profit) * 100 AS HUGEINT)) * 10000
            + CAST(sum(f.line_total) * 100 AS HUGEINT)) // (2 * CAST(sum(f.line_total) * 100 AS HUGEINT))) / 100
            AS DECIMAL(10,2)) AS profit_margin_pct
FROM fact f JOIN dim_products d USING (product_id)
GROUP BY f.product_id, d.product_name, d.category
