-- star: orders, revenue, profit and buyers per sale date
SELECT date_key, count(DISTINCT transaction_id) AS total_transactions,
       CAST(sum(line_total) AS DECIMAL(22,2)) AS total_revenue, CAST(sum(profit) AS DECIMAL(22,2)) AS total_profit,
       count(DISTINCT customer_id) AS unique_customers
FROM fact GROUP BY date_key
