-- one customer per standardised email
WITH s AS (
  SELECT nullif(lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS email_std, customer_id, loaded_at,
         nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_std
  FROM shop_customers
), k AS (SELECT * FROM s WHERE email_std IS NOT NULL)
SELECT email_std, customer_id, phone_std, duplicates FROM (
  SELECT *, row_number() OVER (PARTITION BY email_std ORDER BY customer_id, loaded_at, phone_std NULLS FIRST) AS rn,
         count(DISTINCT customer_id) OVER (PARTITION BY email_std) AS duplicates
  FROM k) WHERE rn = 1
