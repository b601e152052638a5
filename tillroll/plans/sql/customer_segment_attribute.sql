-- star: spending tier of every current customer, null without purchases
SELECT c.customer_id, CAST(s.total_spent AS DECIMAL(22,2)) AS total_spent,
       CASE WHEN s.total_spent IS NULL THEN NULL WHEN s.total_spent < 1000 THEN 'Budget (<$1K)'
            WHEN s.total_spent < 5000 THEN 'Mid-Range ($1K-$5K)' WHEN s.total_spent < 10000 THEN 'Premium ($5K-$10K)'
            ELSE 'VIP ($10K+)' END AS customer_segment
FROM dim_customers c LEFT JOIN (SELECT customer_id, sum(line_total) AS total_spent FROM fact GROUP BY 1) s USING (customer_id)
