-- distinct contacts with trimmed lower-case email and digits-only phone
SELECT customer_id, email, phone,
       nullif(lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') AS email_std,
       nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_std
FROM (SELECT DISTINCT customer_id, email, phone FROM shop_customers)
