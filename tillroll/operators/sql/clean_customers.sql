-- customers with an id and an email, distinct over business columns
SELECT DISTINCT customer_id, first_name, last_name, email, phone, registration_date, city, state, country, age_group
FROM shop_customers WHERE customer_id IS NOT NULL AND email IS NOT NULL
