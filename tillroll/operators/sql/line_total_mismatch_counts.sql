-- staged lines whose total differs from the half-up recomputed total
WITH r AS (SELECT line_total, CAST(quantity AS DECIMAL(18,0)) * unit_price * (100 - discount_percentage) * 10000 AS n4
           FROM shop_transaction_items)
SELECT 'shop_transaction_items' AS table_name, 'line_total_mismatch' AS rule,
       count(*) FILTER (WHERE CAST(line_total * 100 AS HUGEINT)
                        <> sign(n4) * ((2 * abs(CAST(n4 AS HUGEINT)) + 10000) // 20000)) AS violations
FROM r
