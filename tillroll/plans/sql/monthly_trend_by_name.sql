-- star: revenue per month name with years merged, January first
SELECT monthname(any_value(sale_date)) AS month, CAST(sum(line_total) AS DECIMAL(22,2)) AS total_revenue
FROM fact GROUP BY month(sale_date) ORDER BY month(sale_date)
