-- calendar over whole years covering the order dates
WITH b AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM shop_transactions),
d AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, CAST(day(full_date) AS INTEGER) AS day,
       monthname(full_date) AS month_name, dayname(full_date) AS day_name,
       CAST(weekofyear(full_date) AS INTEGER) AS week_of_year, isodow(full_date) >= 6 AS is_weekend
FROM d
