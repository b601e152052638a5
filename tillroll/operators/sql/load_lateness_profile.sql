-- days from sale date to load date, banded, per table
WITH h AS (
  SELECT CASE WHEN l IS NULL THEN 'unknown' WHEN l < 0 THEN 'negative' WHEN l = 0 THEN '0' WHEN l = 1 THEN '1'
              WHEN l <= 7 THEN '2-7' WHEN l <= 30 THEN '8-30' ELSE '31+' END AS band
  FROM (SELECT CAST(loaded_at AS DATE) - transaction_date AS l FROM shop_transactions)
), fh AS (
  SELECT transaction_id, transaction_date FROM (
    SELECT transaction_id, transaction_date, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at,
           transaction_date NULLS FIRST) AS rn
    FROM shop_transactions WHERE transaction_id IS NOT NULL) WHERE rn = 1
), i AS (
  SELECT CASE WHEN l IS NULL THEN 'unknown' WHEN l < 0 THEN 'negative' WHEN l = 0 THEN '0' WHEN l = 1 THEN '1'
              WHEN l <= 7 THEN '2-7' WHEN l <= 30 THEN '8-30' ELSE '31+' END AS band
  FROM (SELECT CAST(it.loaded_at AS DATE) - fh.transaction_date AS l
        FROM shop_transaction_items it LEFT JOIN fh ON fh.transaction_id = it.transaction_id)
), c AS (
  SELECT 'shop_transactions' AS table_name, band, count(*) AS n FROM h GROUP BY band
  UNION ALL SELECT 'shop_transaction_items', band, count(*) FROM i GROUP BY band
)
SELECT table_name, band AS lateness_band, n AS row_count,
       CAST(((2 * CAST(n AS HUGEINT) * 10000 + sum(n) OVER (PARTITION BY table_name))
             // (2 * sum(n) OVER (PARTITION BY table_name))) / 100 AS DECIMAL(5,2)) AS share_pct
FROM c
