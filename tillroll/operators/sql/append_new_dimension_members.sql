-- star: stored customers unchanged plus the earliest feed record of each new customer id
WITH new AS (
  SELECT * FROM (
    SELECT customer_id, email, city, state, age_group,
           row_number() OVER (PARTITION BY customer_id ORDER BY changed_at, email NULLS FIRST, city NULLS FIRST,
                              state NULLS FIRST, age_group NULLS FIRST) AS rn
    FROM customer_changes_feed f
    WHERE NOT EXISTS (SELECT 1 FROM acc_customers c WHERE c.customer_id = f.customer_id))
  WHERE rn = 1
)
SELECT customer_id, 'stored' AS origin, email, city, state, age_group FROM acc_customers
UNION ALL
SELECT customer_id, 'added', email, city, state, age_group FROM new
