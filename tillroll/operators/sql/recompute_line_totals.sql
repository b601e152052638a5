-- every staged line with its total recomputed half up and compared with the stored one
WITH r AS (
  SELECT *, CAST(quantity AS DECIMAL(18,0)) * unit_price * (100 - discount_percentage) * 10000 AS n4
  FROM shop_transaction_items
), c AS (
  SELECT *, CAST(CAST(sign(n4) * ((2 * abs(CAST(n4 AS HUGEINT)) + 10000) // 20000) AS DECIMAL(38,0)) / 100
                 AS DECIMAL(12,2)) AS recomputed
  FROM r
)
SELECT item_id, loaded_at, quantity, unit_price, discount_percentage, line_total AS stored_line_total,
       recomputed AS line_total, line_total = recomputed AS matches
FROM c
