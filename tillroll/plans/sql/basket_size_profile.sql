-- star: orders by number of lines with share, mean units and mean value
WITH o AS (SELECT transaction_id, count(*) AS lines, sum(quantity) AS units, sum(line_total) AS value FROM fact GROUP BY 1),
p AS (SELECT CAST(lines AS INTEGER) AS lines_per_order, count(*) AS orders, sum(units) AS u, sum(value) AS v FROM o GROUP BY 1)
SELECT lines_per_order, orders,
       CAST(((2 * CAST(orders AS HUGEINT) * 10000 + sum(orders) OVER ()) // (2 * sum(orders) OVER ())) / 100 AS DECIMAL(5,2)) AS share_pct,
       CAST(((2 * CAST(u AS HUGEINT) * 100 + orders) // (2 * orders)) / 100 AS DECIMAL(16,2)) AS avg_units,
       CAST(((2 * CAST(v * 100 AS HUGEINT) + orders) // (2 * orders)) / 100 AS DECIMAL(22,2)) AS avg_order_value
FROM p ORDER BY 1
