-- each nightly delivery of orders and lines with its share of clean rows, published from 95 percent
WITH delivered AS (
  SELECT batch_id, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'not_null:transaction_id' END,
    CASE WHEN length(transaction_id) > 20 THEN 'length:transaction_id' END,
    CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
    CASE WHEN length(customer_id) > 20 THEN 'length:customer_id' END,
    CASE WHEN transaction_date IS NULL THEN 'not_null:transaction_date' END,
    CASE WHEN length(transaction_time) > 100 THEN 'length:transaction_time' END,
    CASE WHEN payment_method IS NULL THEN 'not_null:payment_method' END,
    CASE WHEN length(payment_method) > 100 THEN 'length:payment_method' END,
    CASE WHEN length(shipping_address) > 500 THEN 'length:shipping_address' END,
    CASE WHEN total_amount IS NULL THEN 'not_null:total_amount' END,
    CASE WHEN total_amount < 0 THEN 'check:total_amount' END], lambda x: x IS NOT NULL) AS rules
  FROM shop_transactions
  UNION ALL
  SELECT batch_id, list_filter([
    CASE WHEN item_id IS NULL THEN 'not_null:item_id' END,
    CASE WHEN length(item_id) > 20 THEN 'length:item_id' END,
    CASE WHEN transaction_id IS NULL THEN 'not_null:transaction_id' END,
    CASE WHEN length(transaction_id) > 20 THEN 'length:transaction_id' END,
    CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
    CASE WHEN length(product_id) > 20 THEN 'length:product_id' END,
    CASE WHEN quantity IS NULL THEN 'not_null:quantity' END,
    CASE WHEN quantity <= 0 THEN 'check:quantity' END,
    CASE WHEN unit_price IS NULL THEN 'not_null:unit_price' END,
    CASE WHEN unit_price <= 0 THEN 'check:unit_price' END,
    CASE WHEN discount_percentage < 0 OR discount_percentage > 100 THEN 'check:discount_percentage' END,
    CASE WHEN line_total IS NULL THEN 'not_null:line_total' END,
    CASE WHEN line_total <= 0 THEN 'check:line_total' END], lambda x: x IS NOT NULL)
  FROM shop_transaction_items
),
counted AS (
  SELECT batch_id, count(*) AS rows_delivered, count(*) FILTER (len(rules) > 0) AS rows_bad,
    list_sort(list_distinct(flatten(list(rules)))) AS broken_rules
  FROM delivered GROUP BY batch_id
)
SELECT batch_id, rows_delivered, rows_bad,
  CAST(100 * (rows_delivered - rows_bad) AS DOUBLE) / rows_delivered AS clean_pct, broken_rules,
  CASE WHEN 100 * (rows_delivered - rows_bad) >= 95 * rows_delivered THEN 'published' ELSE 'aborted' END AS outcome
FROM counted
