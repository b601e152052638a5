-- star: final fact of loading every batch, from first deliveries of lines and headers
WITH first_line AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY batch_id, loaded_at, transaction_id NULLS FIRST,
             product_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
             discount_percentage NULLS FIRST, line_total NULLS FIRST) AS rn
    FROM shop_transaction_items) WHERE rn = 1
), first_header AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id, loaded_at, customer_id NULLS FIRST,
             transaction_date NULLS FIRST, transaction_time NULLS FIRST, payment_method NULLS FIRST,
             shipping_address NULLS FIRST, total_amount NULLS FIRST) AS rn
    FROM shop_transactions WHERE transaction_id IS NOT NULL) WHERE rn = 1
)
SELECT l.item_id, l.transaction_id, h.customer_id, l.product_id,
       CAST(strftime(h.transaction_date, '%Y%m%d') AS INTEGER) AS date_key,
       l.quantity, l.line_total,
       CAST(round(l.line_total - l.quantity * p.cost, 2) AS DECIMAL(12,2)) AS profit,
       l.batch_id AS first_batch_id
FROM first_line l
JOIN first_header h ON h.transaction_id = l.transaction_id
JOIN acc_products p ON p.product_id = l.product_id
WHERE l.transaction_id IS NOT NULL AND l.product_id IS NOT NULL AND l.quantity IS NOT NULL
  AND l.unit_price IS NOT NULL AND l.line_total IS NOT NULL
  AND coalesce(l.quantity > 0, true) AND coalesce(l.unit_price > 0, true) AND coalesce(l.line_total > 0, true)
  AND coalesce(l.discount_percentage >= 0 AND l.discount_percentage <= 100, true)
  AND coalesce(length(l.item_id) <= 20, true) AND coalesce(length(l.transaction_id) <= 20, true)
  AND coalesce(length(l.product_id) <= 20, true)
  AND h.customer_id IS NOT NULL AND h.transaction_date IS NOT NULL AND h.payment_method IS NOT NULL
  AND h.total_amount IS NOT NULL AND coalesce(h.total_amount >= 0, true)
  AND coalesce(length(h.transaction_id) <= 20, true) AND coalesce(length(h.customer_id) <= 20, true)
  AND coalesce(length(h.transaction_time) <= 100, true) AND coalesce(length(h.payment_method) <= 100, true)
  AND coalesce(length(h.shipping_address) <= 500, true)
  AND h.payment_method IN ('Credit Card', 'Debit Card', 'UPI', 'Cash on Delivery', 'Net Banking')
  AND EXISTS (SELECT 1 FROM acc_customers c WHERE c.customer_id = h.customer_id)
