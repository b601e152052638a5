-- star: collapsed rows per table, outcome and first failing stage
WITH n AS (
  SELECT 'shop_customers' AS t, (SELECT count(*) FROM c_collapsed) AS coll, (SELECT count(*) FROM c_survive) AS surv,
         (SELECT count(*) FROM acc_customers) AS uniq, (SELECT count(*) FROM acc_customers) AS acc
  UNION ALL SELECT 'shop_products', (SELECT count(*) FROM p_collapsed), (SELECT count(*) FROM p_survive),
         (SELECT count(*) FROM acc_products), (SELECT count(*) FROM acc_products)
  UNION ALL SELECT 'shop_transactions', (SELECT count(*) FROM t_collapsed), (SELECT count(*) FROM t_survive),
         (SELECT count(*) FROM t_unique), (SELECT count(*) FROM acc_transactions)
  UNION ALL SELECT 'shop_transaction_items', (SELECT count(*) FROM i_collapsed), (SELECT count(*) FROM i_survive),
         (SELECT count(*) FROM i_unique), (SELECT count(*) FROM acc_items)
), r AS (
  SELECT t, 'accepted' AS outcome, NULL AS reason, acc AS rows FROM n
  UNION ALL SELECT t, 'rejected', 'row_rule', coll - surv FROM n
  UNION ALL SELECT t, 'rejected', 'duplicate_key', surv - uniq FROM n
  UNION ALL SELECT t, 'rejected', 'orphan', uniq - acc FROM n
)
SELECT t AS table_name, outcome, reason, rows FROM r WHERE rows > 0
