-- star: revenue, profit, units and margin per category
WITH c AS (
  SELECT d.category, count(DISTINCT f.product_id) AS product_count,
         CAST(sum(f.line_total) AS DECIMAL(22,2)) AS category_revenue,
         CAST(sum(f.profit) AS DECIMAL(22,2)) AS category_profit,
         CAST(sum(f.quantity) AS BIGINT) AS units_sold,
         CAST(sum(f.profit) * 100 AS HUGEINT) AS n, CAST(sum(f.line_total) * 100 AS HUGEINT) AS d
  FROM fact f JOIN dim_products d USING (product_id)
  GROUP BY d.category
)
SELECT category, product_count, category_revenue, category_profit, units_sold,
       CASE WHEN d <> 0 THEN CAST(sign(n) * ((2 * abs(n) * 10000 + abs(d)) // (2 * abs(d))) / 100
                                  AS DECIMAL(10,2)) END AS profit_margin_pct
FROM c
ORDER BY category_revenue DESC, category
