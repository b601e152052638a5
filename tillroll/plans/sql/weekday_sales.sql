-- star: lines, revenue and selling days per weekday, Monday first
SELECT dayname(any_value(sale_date)) AS day_name, count(*) AS transaction_count,
       CAST(((2 * CAST(sum(line_total) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(16,2)) AS avg_transaction_value,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS total_day_revenue,
       count(DISTINCT sale_date) AS sales_days
FROM fact
GROUP BY isodow(sale_date)
ORDER BY isodow(sale_date)
