-- star
WITH sold AS (
  SELECT product_id, date_trunc('month', sale_date)::DATE AS month, sum(quantity)::HUGEINT AS u,
         (sum(line_total) * 100)::HUGEINT AS cents
  FROM fact GROUP BY ALL
),
span AS (
  SELECT unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH))::DATE AS month FROM sold
),
pairs AS (
  SELECT s.month, p.product_id, p.category, n.u AS u1, n.cents AS r1, b.u AS u0, b.cents AS r0
  FROM span s CROSS JOIN dim_products p
  LEFT JOIN sold n ON n.product_id = p.product_id AND n.month = s.month
  LEFT JOIN sold b ON b.product_id = p.product_id AND b.month = s.month - INTERVAL 1 MONTH
  WHERE n.u IS NOT NULL OR b.u IS NOT NULL
),
split AS (
  SELECT *, sign(u1 - u0)::HUGEINT * ((2 * abs(u1 - u0) * r0 + u0) // (2 * u0)) AS volume FROM pairs
)
SELECT month, category,
       (coalesce(sum(r0), 0)::DECIMAL(30,2) / 100)::DECIMAL(22,2) AS revenue_before,
       (coalesce(sum(r1), 0)::DECIMAL(30,2) / 100)::DECIMAL(22,2) AS revenue,
       (coalesce(sum(volume), 0)::DECIMAL(30,2) / 100)::DECIMAL(22,2) AS volume_effect,
       (coalesce(sum(r1 - r0 - volume), 0)::DECIMAL(30,2) / 100)::DECIMAL(22,2) AS price_effect,
       (coalesce(sum(r1) FILTER (u0 IS NULL), 0)::DECIMAL(30,2) / 100)::DECIMAL(22,2) AS started_effect,
       (coalesce(-sum(r0) FILTER (u1 IS NULL), 0)::DECIMAL(30,2) / 100)::DECIMAL(22,2) AS stopped_effect
FROM split GROUP BY month, category
