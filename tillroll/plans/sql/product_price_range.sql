-- star: each accepted product's list price banded at 1000, 5000 and 15000
SELECT product_id, price,
       CASE WHEN price < 1000 THEN 'Low' WHEN price < 5000 THEN 'Medium' WHEN price < 15000 THEN 'High' ELSE 'Premium' END
         AS price_range
FROM dim_products
