-- star: headline figures of first-half 2024 Electronics and Books sales paid by UPI or Credit Card
WITH f AS (
  SELECT f.* FROM fact f JOIN dim_products d USING (product_id)
  WHERE f.sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    AND d.category IN ('Electronics', 'Books') AND f.payment_method_name IN ('UPI', 'Credit Card')
), t AS (
  SELECT count(*) AS n, CAST(coalesce(sum(line_total), 0) AS DECIMAL(22,2)) AS r,
         CAST(coalesce(sum(profit), 0) AS DECIMAL(22,2)) AS p, count(DISTINCT customer_id) AS c FROM f
)
SELECT n AS lines, r AS revenue, p AS profit, c AS customers,
       CASE WHEN n > 0 THEN CAST(((2 * CAST(r * 100 AS HUGEINT) + n) // (2 * n)) / 100 AS DECIMAL(22,2)) END
         AS average_line_value,
       CASE WHEN r <> 0 THEN CAST(sign(p) * ((2 * abs(CAST(p * 100 AS HUGEINT)) * 10000 + CAST(r * 100 AS HUGEINT))
            // (2 * CAST(r * 100 AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS margin_pct
FROM t
