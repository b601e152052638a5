-- rows per table, order date range and integrity results
WITH o AS (
  SELECT (SELECT count(*) FROM shop_transactions t WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = t.customer_id))
       + (SELECT count(*) FROM shop_transaction_items i WHERE NOT EXISTS (SELECT 1 FROM shop_transactions t WHERE t.transaction_id = i.transaction_id))
       + (SELECT count(*) FROM shop_transaction_items i WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id))
         AS orphan_records,
         (SELECT count(*) FILTER (WHERE n4 IS NULL OR line_total IS NULL OR CAST(line_total * 100 AS HUGEINT)
                 <> sign(n4) * ((2 * abs(CAST(n4 AS HUGEINT)) + 10000) // 20000))
          FROM (SELECT line_total, CAST(quantity AS DECIMAL(18,0)) * unit_price * (100 - discount_percentage) * 10000 AS n4
                FROM shop_transaction_items))
       + (SELECT count(*) FILTER (WHERE price <= 0) FROM shop_products) AS constraint_violations,
         (SELECT count(*) FROM shop_customers) + (SELECT count(*) FROM shop_products)
       + (SELECT count(*) FROM shop_transactions) + (SELECT count(*) FROM shop_transaction_items) AS total_records
), s AS (
  SELECT CAST(orphan_records AS BIGINT) AS orphan_records, CAST(constraint_violations AS BIGINT) AS constraint_violations,
         CAST(total_records AS BIGINT) AS total_records,
         CASE WHEN orphan_records + constraint_violations = 0 THEN 100.0::DOUBLE
              ELSE greatest(0.0::DOUBLE, 100.0::DOUBLE - 100.0::DOUBLE * CAST(orphan_records + constraint_violations AS DOUBLE)
                            / CAST(total_records AS DOUBLE)) END AS integrity_score
  FROM o
)
SELECT (SELECT count(*) FROM shop_customers) AS customers, (SELECT count(*) FROM shop_products) AS products,
       (SELECT count(*) FROM shop_transactions) AS transactions, (SELECT count(*) FROM shop_transaction_items) AS items,
       s.total_records, (SELECT min(transaction_date) FROM shop_transactions) AS first_order_date,
       (SELECT max(transaction_date) FROM shop_transactions) AS last_order_date,
       s.orphan_records, s.constraint_violations, s.integrity_score
FROM s
