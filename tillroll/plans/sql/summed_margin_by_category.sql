-- star: sum of per-product margin percentages per category
WITH p AS (
  SELECT d.category,
         CAST(sign(sum(f.profit)) * ((2 * abs(CAST(sum(f.profit) * 100 AS HUGEINT)) * 10000
              + CAST(sum(f.line_total) * 100 AS HUGEINT)) // (2 * CAST(sum(f.line_total) * 100 AS HUGEINT))) / 100
              AS DECIMAL(10,2)) AS m
  FROM fact f JOIN dim_products d USING (product_id) GROUP BY f.product_id, d.category
)
SELECT category, CAST(sum(m) AS DECIMAL(20,2)) AS sum_margin_pct FROM p GROUP BY category
