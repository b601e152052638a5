-- star: revenue, lines and profit per year and month
SELECT monthname(any_value(sale_date)) AS month, CAST(year(sale_date) AS INTEGER) AS year,
       sum(line_total) AS total_revenue, count(*) AS total_transactions, sum(profit) AS total_profit
FROM fact GROUP BY year(sale_date), month(sale_date)
