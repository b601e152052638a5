-- star: lines, revenue and profit per effective discount band
WITH b AS (
  SELECT *, CASE WHEN line_total = unit_price * quantity THEN 1
                 WHEN line_total > 0.9 * unit_price * quantity THEN 2
                 WHEN line_total > 0.75 * unit_price * quantity THEN 3
                 WHEN line_total > 0.5 * unit_price * quantity THEN 4
                 ELSE 5 END AS band
  FROM fact
)
SELECT CASE band WHEN 1 THEN '0% (No Discount)' WHEN 2 THEN '1-10%' WHEN 3 THEN '11-25%'
                 WHEN 4 THEN '26-50%' ELSE '50%+' END AS discount_range,
       count(*) AS quantity_sold, sum(line_total) AS total_revenue,
       CAST(((2 * CAST(sum(line_total) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(16,2)) AS avg_line_total,
       sum(profit) AS total_profit
FROM b
GROUP BY band
ORDER BY band
