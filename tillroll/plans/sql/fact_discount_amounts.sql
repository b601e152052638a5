-- star: list value, charged total and discount of each line
SELECT item_id, CAST(quantity * unit_price AS DECIMAL(22,2)) AS gross_amount, line_total,
       CAST(quantity * unit_price - line_total AS DECIMAL(22,2)) AS discount_amount
FROM fact
