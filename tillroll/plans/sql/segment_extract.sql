-- star: spending tiers with dollar-range labels
WITH spend AS (SELECT customer_id, sum(line_total) AS s FROM fact GROUP BY 1),
t AS (SELECT CASE WHEN s < 1000 THEN 1 WHEN s < 5000 THEN 2 WHEN s < 10000 THEN 3 ELSE 4 END AS tier, s FROM spend)
SELECT CASE tier WHEN 1 THEN '$0-$999' WHEN 2 THEN '$1000-$4999' WHEN 3 THEN '$5000-$9999' ELSE '$10000+' END
         AS spending_segment,
       count(*) AS customer_count, CAST(sum(s) AS DECIMAL(22,2)) AS segment_revenue,
       CAST(((2 * CAST(sum(s) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100 AS DECIMAL(22,2)) AS avg_customer_value
FROM t GROUP BY tier
