-- star: lines, revenue, profit and distinct buyers per calendar month
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       monthname(any_value(sale_date)) AS month_name,
       count(*) AS total_transactions,
       sum(line_total) AS total_revenue,
       sum(profit) AS total_profit,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(((2 * CAST(sum(line_total) * 100 AS HUGEINT) + count(*)) // (2 * count(*))) / 100
            AS DECIMAL(16,2)) AS avg_transaction_value
FROM fact
GROUP BY 1, 2
ORDER BY 1, 2
