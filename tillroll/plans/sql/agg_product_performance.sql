-- star: units, revenue, profit and mean discount per product
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold, sum(line_total) AS total_revenue,
       sum(profit) AS total_profit,
       CASE WHEN count(discount_percentage) > 0 THEN
         CAST(((2 * CAST(sum(discount_percentage) * 100 AS HUGEINT) + count(discount_percentage))
               // (2 * count(discount_percentage))) / 100 AS DECIMAL(5,2)) END AS avg_discount_percentage
FROM fact GROUP BY product_id
