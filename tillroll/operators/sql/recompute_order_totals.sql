-- order totals as the sum of first-delivered lines' recomputed totals
WITH first_line AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY loaded_at, transaction_id NULLS FIRST,
      product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST, discount_percentage NULLS FIRST,
      line_total NULLS FIRST, batch_id NULLS FIRST) AS rn
    FROM shop_transaction_items WHERE item_id IS NOT NULL) WHERE rn = 1
), lines AS (
  SELECT transaction_id,
         CAST(sign(n4) * ((2 * abs(CAST(n4 AS HUGEINT)) + 10000) // 20000) AS DECIMAL(38,0)) / 100 AS total
  FROM (SELECT transaction_id, CAST(quantity AS DECIMAL(18,0)) * unit_price * (100 - discount_percentage) * 10000 AS n4
        FROM first_line)
), per_order AS (
  SELECT transaction_id, count(*) AS line_count, sum(total) AS total_amount FROM lines
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), headers AS (
  SELECT transaction_id, min(total_amount) AS lo, max(total_amount) AS hi, count(*) - count(total_amount) AS nulls
  FROM shop_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT h.transaction_id, coalesce(p.line_count, 0) AS line_count,
       CAST(coalesce(p.total_amount, 0) AS DECIMAL(22,2)) AS total_amount,
       (h.nulls > 0 OR h.lo <> CAST(coalesce(p.total_amount, 0) AS DECIMAL(22,2))
        OR h.hi <> CAST(coalesce(p.total_amount, 0) AS DECIMAL(22,2))) AS stored_totals_differ
FROM headers h LEFT JOIN per_order p USING (transaction_id)
