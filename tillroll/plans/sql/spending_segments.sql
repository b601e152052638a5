-- star: customers and revenue per spending tier
WITH spend AS (
  SELECT customer_id, sum(line_total) AS total_spent FROM fact GROUP BY customer_id
), tiered AS (
  SELECT *, CASE WHEN total_spent < 1000 THEN 1 WHEN total_spent < 5000 THEN 2
                 WHEN total_spent < 10000 THEN 3 ELSE 4 END AS tier
  FROM spend
)
SELECT CASE tier WHEN 1 THEN 'Budget (<$1K)' WHEN 2 THEN 'Mid-Range ($1K-$5K)'
                 WHEN 3 THEN 'Premium ($5K-$10K)' ELSE 'VIP ($10K+)' END AS spending_segment,
       count(*) AS customer_count,
       CAST(sum(total_spent) AS DECIMAL(22,2)) AS segment_revenue,
       CAST(((2 * CAST(sum(total_spent) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(22,2)) AS avg_customer_value
FROM tiered
GROUP BY tier
ORDER BY tier
