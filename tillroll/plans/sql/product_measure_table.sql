-- star: category and product name against summed margin, revenue and units
WITH p AS (
  SELECT f.product_id, d.category, d.product_name, sum(f.line_total) AS r, sum(f.quantity) AS u,
         CAST(sign(sum(f.profit)) * ((2 * abs(CAST(sum(f.profit) * 100 AS HUGEINT)) * 10000
              + CAST(sum(f.line_total) * 100 AS HUGEINT)) // (2 * CAST(sum(f.line_total) * 100 AS HUGEINT))) / 100
              AS DECIMAL(10,2)) AS m
  FROM fact f JOIN dim_products d USING (product_id) GROUP BY f.product_id, d.category, d.product_name
), g AS (SELECT category, product_name, sum(m) AS m, sum(r) AS r, sum(u) AS u FROM p GROUP BY 1, 2)
SELECT category, product_name, 'sum_margin_pct' AS measure, CAST(m AS DECIMAL(24,2)) AS value FROM g
UNION ALL SELECT category, product_name, 'total_revenue', CAST(r AS DECIMAL(24,2)) FROM g
UNION ALL SELECT category, product_name, 'units_sold', CAST(u AS DECIMAL(24,2)) FROM g
