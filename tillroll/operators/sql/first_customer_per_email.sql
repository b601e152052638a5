-- per exact email, the row of the smallest customer id then the earliest load
SELECT email, customer_id, first_name, last_name, phone, registration_date, city, state, country, age_group, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY customer_id, loaded_at, first_name NULLS FIRST,
             last_name NULLS FIRST, phone NULLS FIRST, registration_date NULLS FIRST, city NULLS FIRST,
             state NULLS FIRST, country NULLS FIRST, age_group NULLS FIRST) AS rn
      FROM shop_customers WHERE email IS NOT NULL)
WHERE rn = 1
