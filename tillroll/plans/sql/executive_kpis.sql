-- star: headline totals with average line value and margin
WITH t AS (SELECT CAST(sum(line_total) AS DECIMAL(22,2)) AS r, CAST(sum(profit) AS DECIMAL(22,2)) AS p, count(*) AS n FROM fact)
SELECT r AS total_revenue, p AS total_profit, n AS total_transactions,
       CASE WHEN n > 0 THEN CAST(((2 * CAST(r * 100 AS HUGEINT) + n) // (2 * n)) / 100 AS DECIMAL(22,2)) END
         AS average_order_value,
       CASE WHEN r <> 0 THEN CAST(sign(p) * ((2 * abs(CAST(p * 100 AS HUGEINT)) * 10000 + CAST(r * 100 AS HUGEINT))
            // (2 * CAST(r * 100 AS HUGEINT))) / 100 AS DECIMAL(10,2)) END AS profit_margin
FROM t
