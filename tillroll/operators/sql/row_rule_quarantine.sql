-- every staged row breaking a not-null, check or length rule, with all rules broken
SELECT * FROM (
SELECT 'shop_customers' AS table_name, customer_id AS record_id, list_filter([
  CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
  CASE WHEN length(customer_id) > 20 THEN 'length:customer_id' END,
  CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
  CASE WHEN length(first_name) > 100 THEN 'length:first_name' END,
  CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
  CASE WHEN length(last_name) > 100 THEN 'length:last_name' END,
  CASE WHEN email IS NULL THEN 'not_null:email' END,
  CASE WHEN length(email) > 255 THEN 'length:email' END,
  CASE WHEN length(phone) > 20 THEN 'length:phone' END,
  CASE WHEN registration_date IS NULL THEN 'not_null:registration_date' END,
  CASE WHEN length(city) > 100 THEN 'length:city' END,
  CASE WHEN length(state) > 100 THEN 'length:state' END,
  CASE WHEN length(country) > 100 THEN 'length:country' END,
  CASE WHEN length(age_group) > 20 THEN 'length:age_group' END], lambda x: x IS NOT NULL) AS reasons
FROM shop_customers
UNION ALL
SELECT 'shop_products', product_id, list_filter([
  CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
  CASE WHEN length(product_id) > 20 THEN 'length:product_id' END,
  CASE WHEN product_name IS NULL THEN 'not_null:product_name' END,
  CASE WHEN length(product_name) > 255 THEN 'length:product_name' END,
  CASE WHEN category IS NULL THEN 'not_null:category' END,
  CASE WHEN length(category) > 100 THEN 'length:category' END,
  CASE WHEN length(sub_category) > 100 THEN 'length:sub_category' END,
  CASE WHEN price IS NULL THEN 'not_null:price' END,
  CASE WHEN price <= 0 THEN 'check:price' END,
  CASE WHEN cost IS NULL THEN 'not_null:cost' END,
  CASE WHEN cost <= 0 THEN 'check:cost' END,
  CASE WHEN length(brand) > 100 THEN 'length:brand' END,
  CASE WHEN stock_quantity < 0 THEN 'check:stock_quantity' END,
  CASE WHEN length(supplier_id) > 20 THEN 'length:supplier_id' END], lambda x: x IS NOT NULL)
FROM shop_products
UNION ALL
SELECT 'shop_transactions', transaction_id, list_filter([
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
  CASE WHEN total_amount < 0 THEN 'check:total_amount' END], lambda x: x IS NOT NULL)
FROM shop_transactions
UNION ALL
SELECT 'shop_transaction_items', item_id, list_filter([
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
) WHERE len(reasons) > 0
