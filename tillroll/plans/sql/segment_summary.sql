-- star: spending tiers with dollar labels and each tier's share of customers
WITH spend AS (SELECT customer_id, sum(line_total) AS s FROM fact GROUP BY 1),
t AS (SELECT CASE WHEN s < 1000 THEN '$0-$999' WHEN s < 5000 THEN '$1000-$4999' WHEN s < 10000 THEN '$5000-$9999'
                  ELSE '$10000+' END AS spending_segment, count(*) AS customer_count, sum(s) AS segment_revenue
      FROM spend GROUP BY 1)
SELECT spending_segment, customer_count, CAST(segment_revenue AS DECIMAL(22,2)) AS segment_revenue,
       CAST(((2 * CAST(segment_revenue * 100 AS HUGEINT) + customer_count) // (2 * customer_count)) / 100
            AS DECIMAL(22,2)) AS avg_customer_value,
       CAST(((2 * CAST(customer_count AS HUGEINT) * 10000 + sum(customer_count) OVER ())
             // (2 * sum(customer_count) OVER ())) / 100 AS DECIMAL(5,2)) AS customer_share_pct
FROM t
