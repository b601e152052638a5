-- calendar days flagged as holidays with their sorted distinct names
WITH b AS (SELECT min(transaction_date) AS lo, max(transaction_date) AS hi FROM shop_transactions),
d AS (SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS DATE) AS full_date FROM b),
h AS (SELECT holiday_date, list_sort(list(DISTINCT holiday_name)) AS names FROM holidays GROUP BY holiday_date)
SELECT CAST(strftime(d.full_date, '%Y%m%d') AS INTEGER) AS date_key, d.full_date,
       h.names IS NOT NULL AS is_holiday, coalesce(h.names, []::VARCHAR[]) AS holiday_names
FROM d LEFT JOIN h ON h.holiday_date = d.full_date
