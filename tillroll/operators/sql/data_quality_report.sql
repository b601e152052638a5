-- five quality dimensions with status, issues, score and grade
WITH items_exp AS (
  SELECT *, CAST(quantity AS DECIMAL(18,0)) * unit_price * (100 - discount_percentage) * 10000 AS n4 FROM shop_transaction_items
), d AS (
  SELECT 'completeness' AS dimension,
    (SELECT (count(*) - count(customer_id)) + (count(*) - count(email)) + (count(*) - count(first_name)) + (count(*) - count(last_name)) FROM shop_customers)
  + (SELECT (count(*) - count(product_id)) + (count(*) - count(product_name)) + (count(*) - count(price)) + (count(*) - count(cost)) FROM shop_products)
  + (SELECT (count(*) - count(transaction_id)) + (count(*) - count(customer_id)) + (count(*) - count(transaction_date)) FROM shop_transactions)
  + (SELECT (count(*) - count(item_id)) + (count(*) - count(transaction_id)) + (count(*) - count(product_id))
       + (count(*) - count(quantity)) + (count(*) - count(line_total)) FROM shop_transaction_items) AS issues
  UNION ALL SELECT 'uniqueness',
    (SELECT count(*) FROM (SELECT customer_id FROM shop_customers GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT product_id FROM shop_products GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT transaction_id FROM shop_transactions GROUP BY 1 HAVING count(*) > 1))
  + (SELECT count(*) FROM (SELECT item_id FROM shop_transaction_items GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'validity',
    (SELECT count(*) FILTER (WHERE price <= 0) + count(*) FILTER (WHERE cost <= 0) FROM shop_products)
  + (SELECT count(*) FILTER (WHERE quantity <= 0) + count(*) FILTER (WHERE discount_percentage < 0 OR discount_percentage > 100)
     FROM shop_transaction_items)
  UNION ALL SELECT 'consistency',
    (SELECT count(*) FILTER (WHERE CAST(line_total * 100 AS HUGEINT)
            <> sign(n4) * ((2 * abs(CAST(n4 AS HUGEINT)) + 10000) // 20000)) FROM items_exp)
  UNION ALL SELECT 'referential_integrity',
    (SELECT count(*) FROM shop_transactions t WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = t.customer_id))
  + (SELECT count(*) FROM shop_transaction_items i WHERE NOT EXISTS (SELECT 1 FROM shop_transactions t WHERE t.transaction_id = i.transaction_id))
  + (SELECT count(*) FROM shop_transaction_items i WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id))
), r AS (
  SELECT (SELECT count(*) FROM shop_customers) + (SELECT count(*) FROM shop_products)
       + (SELECT count(*) FROM shop_transactions) + (SELECT count(*) FROM shop_transaction_items) AS total_rows
), t AS (SELECT (SELECT sum(issues) FROM d) AS total_issues, total_rows FROM r)
SELECT d.dimension, CASE WHEN d.issues = 0 THEN 'PASS' ELSE 'FAIL' END AS status, CAST(d.issues AS BIGINT) AS issues,
       CAST(CASE WHEN total_issues = 0 THEN 100 WHEN total_rows - total_issues <= 0 THEN 0
                 ELSE ((2 * CAST(total_rows - total_issues AS HUGEINT) * 10000 + total_rows) // (2 * total_rows)) / 100 END
            AS DECIMAL(5,2)) AS quality_score,
       CASE WHEN total_issues = 0 OR 100 * (total_rows - total_issues) >= 95 * total_rows THEN 'A'
            WHEN 100 * (total_rows - total_issues) >= 85 * total_rows THEN 'B'
            WHEN 100 * (total_rows - total_issues) >= 75 * total_rows THEN 'C'
            WHEN 100 * (total_rows - total_issues) >= 60 * total_rows THEN 'D' ELSE 'F' END AS grade
FROM d, t
ORDER BY list_position(['completeness', 'uniqueness', 'validity', 'consistency', 'referential_integrity'], d.dimension)
